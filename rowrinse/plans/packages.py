"""Distribute a user's UDF package so that it can be imported on every executor."""

from __future__ import annotations

import hashlib
import inspect
import io
import sys
from pathlib import Path, PurePosixPath
from zipfile import ZipFile, ZipInfo

from pyspark.sql import SparkSession

from rowrinse import storage
from rowrinse.workspace import create_scratch_dir


def ship_package(spark: SparkSession, path: str) -> None:
    """Distribute a zip archive from any file system, or a local package directory, to executors.

    Repeated calls with the same content are no-ops. Python caches imported modules, so two
    different packages with the same name can't be used in one application.
    """
    members = (
        _read_zip_members(spark, path)
        if path.endswith(".zip")
        else _read_folder_members(Path(path))
    )
    archive_bytes = _build_importable_zip(members)
    archive_name = f"functions-{hashlib.sha256(archive_bytes).hexdigest()[:16]}.zip"
    if archive_name not in map(storage.base_name, spark.sparkContext.listFiles):
        shared_path = storage.join(create_scratch_dir(spark), archive_name)
        storage.write_bytes(spark, shared_path, archive_bytes)
        spark.sparkContext.addPyFile(storage.qualify_path(spark, shared_path))
        _unload_archive_modules(archive_name)


def _unload_archive_modules(archive_name: str) -> None:
    """Unload the archive's cached modules, which point to an earlier SparkContext's deleted copy."""
    for name, module in list(sys.modules.items()):
        if archive_name in str(inspect.getattr_static(module, "__file__", "")):
            del sys.modules[name]


def _read_zip_members(spark: SparkSession, path: str) -> dict[str, bytes]:
    with ZipFile(io.BytesIO(storage.read_bytes(spark, path))) as archive:
        return {name: archive.read(name) for name in archive.namelist()}


def _read_folder_members(package_dir: Path) -> dict[str, bytes]:
    package_dir = package_dir.resolve(strict=True)
    return {
        file.relative_to(package_dir.parent).as_posix(): file.read_bytes()
        for file in package_dir.rglob("*")
        if file.is_file() and file.suffix != ".pyc"
    }


def _build_importable_zip(members: dict[str, bytes]) -> bytes:
    # A namespace package (no __init__.py) can only be imported from a zip with directory entries.
    dir_entries = {
        f"{parent}/": b""
        for name in members
        for parent in PurePosixPath(name).parents[:-1]
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, content in sorted({**dir_entries, **members}.items()):
            archive.writestr(ZipInfo(name), content)
    return buffer.getvalue()
