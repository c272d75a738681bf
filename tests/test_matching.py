"""Fuzzy matching of merchant names and account holders. All personal data here is synthetic."""

import random
import re
from collections import Counter
from datetime import date, datetime, timedelta
from functools import cache
from itertools import combinations
from string import ascii_lowercase

import pytest

from rowrinse.holders.linkage import LinkageModel, build_holder_profiles, link_holders
from rowrinse.holders.queries import fuzzy_duplicate_holders, holder_linkage_model
from rowrinse.repair.queries import standardize_merchants
from rowrinse.tables import read_table
from tests import plain
from tests.support import assert_rows_equal, read_table_rows, table

RECORD_SCHEMA = """
    acct_num string, full_name string, dob date, address struct<street: string, postcode: string>,
    phones array<string>, ssn string, record_id bigint, updated_at timestamp_ntz
"""


def expected_merchants(data_dir: str) -> list[tuple]:
    def normalize(name: str) -> str:
        return re.sub(r" #[0-9]+\Z", "", plain.normalize_name(name))

    merchants = [
        (
            normalize(merchant["merchant_name"]),
            merchant["merchant_id"],
            merchant["merchant_name"],
        )
        for merchant in read_table_rows(data_dir, "merchants")
    ]

    @cache
    def find_best_match(text: str) -> tuple:
        # Pruning is safe because each edit introduces at most one new character.
        candidates = [
            merchant
            for merchant in merchants
            if len(set(text).difference(merchant[0])) <= 2
        ]
        distances = [
            (plain.edit_distance(text, normalized), *merchant)
            for normalized, *merchant in candidates
        ]
        matches = [match for match in distances if match[0] is not None]
        distance, *merchant = min(matches, default=(None, None, None))
        return *merchant, distance

    name_counts = Counter(
        row["merchant"] for row in read_table_rows(data_dir, "raw_transactions")
    )
    return [
        (text, n, *find_best_match(normalize(text)))
        for text, n in name_counts.items()
        if plain.is_filled(text)
    ]


def expected_holder_pairs(data_dir: str) -> list[tuple]:
    versions = read_table_rows(data_dir, "account_records")
    versions.sort(key=lambda row: (row["updated_at"], row["record_id"]))
    latest_by_account = {
        row["acct_num"]: row for row in versions if plain.is_filled(row["acct_num"])
    }
    holders = [
        row
        for _, row in sorted(latest_by_account.items())
        if plain.is_filled(row["full_name"])
        and (row["dob"] or date.min) > date(1900, 1, 1)
    ]
    pairs = [
        (
            a["acct_num"],
            b["acct_num"],
            plain.edit_distance(
                *(plain.normalize_name(row["full_name"]) for row in (a, b))
            ),
            plain.is_filled(a["ssn"]) and a["ssn"] == b["ssn"],
        )
        for a, b in combinations(holders, 2)
        if a["dob"] == b["dob"]
    ]
    return [pair for pair in pairs if pair[2] is not None]


def test_merchant_matches_equal_brute_force(spark, data_dir):
    assert_rows_equal(
        standardize_merchants(spark, data_dir), expected_merchants(data_dir)
    )


def test_holder_pairs_equal_brute_force(spark, data_dir):
    assert_rows_equal(
        fuzzy_duplicate_holders(spark, data_dir), expected_holder_pairs(data_dir)
    )


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_salting_does_not_change_matches(spark, odd_dir):
    assert_rows_equal(
        standardize_merchants(spark, odd_dir), expected_merchants(odd_dir)
    )
    assert_rows_equal(
        fuzzy_duplicate_holders(spark, odd_dir), expected_holder_pairs(odd_dir)
    )


class TestLinkage:
    KEPT_SHARES = (0.9, 0.95, 0.7, 0.5)

    def two_accounts_each(self, n_people: int):
        """Build accounts ``<person>a`` and ``<person>b`` whose fields agree at ``KEPT_SHARES`` rates."""
        rng = random.Random(7)

        def generate_profile() -> tuple:
            name, street = (
                "".join(rng.choices(ascii_lowercase, k=12)) for _ in range(2)
            )
            dob = date(1950, 1, 1) + timedelta(rng.randrange(15_000))
            return name, dob, (street, "01234"), [str(rng.randrange(10**9))]

        rows = []
        for person in range(n_people):
            profile_a = generate_profile()
            field_choices = zip(profile_a, generate_profile(), self.KEPT_SHARES)
            profile_b = [
                original if rng.random() < rate else new
                for original, new, rate in field_choices
            ]
            rows += [
                (f"{person}a", *profile_a),
                (f"{person}b", profile_b[0][1:].upper(), *profile_b[1:]),
            ]
        return table(
            RECORD_SCHEMA, *[(*row, None, 1, datetime(2025, 1, 1)) for row in rows]
        )

    def test_model_learns_field_agreement_rates_and_can_be_reloaded(
        self, spark, tmp_path
    ):
        records_df = self.two_accounts_each(600)
        pairs_df, model = link_holders(records_df)
        assert model.m == pytest.approx(self.KEPT_SHARES, abs=0.06)
        linked_pairs = pairs_df.filter("holder_id IS NOT NULL").collect()
        assert all(pair.acct_a[:-1] == pair.acct_b[:-1] for pair in linked_pairs)
        assert len(linked_pairs) > 0.9 * 600

        model.save(spark, str(tmp_path / "model.json"))
        loaded_model = LinkageModel.load(spark, str(tmp_path / "model.json"))
        assert_rows_equal(link_holders(records_df, loaded_model)[0], pairs_df)

    def test_links_have_high_precision_and_recall_against_held_out_ssn(
        self, spark, medium_dir
    ):
        pairs = (
            holder_linkage_model(spark, medium_dir)
            .filter("same_ssn IS NOT NULL")
            .collect()
        )
        linked_pairs = [pair for pair in pairs if pair.holder_id is not None]
        n_true_positives = sum(pair.same_ssn for pair in linked_pairs)
        assert n_true_positives > 0.97 * len(linked_pairs)
        assert n_true_positives > 0.97 * sum(pair.same_ssn for pair in pairs)

    def test_most_pairs_with_same_ssn_get_same_holder_id(self, spark, medium_dir):
        pairs = (
            holder_linkage_model(spark, medium_dir)
            .filter("holder_id IS NOT NULL")
            .collect()
        )
        holder_ids = {account: pair.holder_id for pair in pairs for account in pair[:2]}
        profiles_df = build_holder_profiles(
            read_table(spark, medium_dir, "account_records")
        )
        accounts = profiles_df.dropna(subset="ssn").select("acct_num", "ssn").collect()
        linked_flags = [
            holder_ids.get(a, a) == holder_ids.get(b, b)
            for (a, ssn), (b, other_ssn) in combinations(accounts, 2)
            if ssn == other_ssn
        ]
        assert sum(linked_flags) > 0.85 * len(linked_flags)

    def test_clusters_equal_brute_force_when_unrelated_accounts_share_values(self):
        rng = random.Random(3)
        model = LinkageModel(1e-5, [0.95] * 4, [0.01] * 4)
        accounts = {
            f"{i:03d}": [
                rng.choice(
                    [None, *(f"{letter * 6}{rng.randrange(2)}" for letter in "abcdefg")]
                ),
                rng.choice([None, *(date(1980, 1, day) for day in range(1, 9))]),
                rng.choice([None, *((street, "01234") for street in "pqrstu")]),
                rng.choice([None, *([phone] for phone in "123456")]),
            ]
            for i in range(250)
        }
        expected_ids = {account: account for account in accounts}
        for (a, profile_a), (b, profile_b) in combinations(accounts.items(), 2):
            odds = model.match_share / (1 - model.match_share)
            for field_index, (x, y) in enumerate(zip(profile_a, profile_b)):
                if x and y:
                    odds *= (
                        95
                        if x == y or (field_index == 0 and x[0] == y[0])
                        else 0.05 / 0.99
                    )
            if odds / (1 + odds) >= 0.05:
                min_id, max_id = sorted((expected_ids[a], expected_ids[b]))
                expected_ids = {
                    key: min_id if holder_id == max_id else holder_id
                    for key, holder_id in expected_ids.items()
                }
        rows = [
            (key, *values, None, 1, datetime(2025, 1, 1))
            for key, values in accounts.items()
        ]
        pairs_df, _ = link_holders(
            table(RECORD_SCHEMA, *rows), model, min_probability=0.05
        )
        actual_ids = {
            account: p.holder_id
            for p in pairs_df.collect()
            if p.holder_id
            for account in p[:2]
        }
        assert {
            account: actual_ids.get(account, account) for account in accounts
        } == expected_ids
        assert 20 < len(set(expected_ids.values())) < 200

    @pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
    def test_edge_case_inputs_yield_distinct_pairs_with_valid_probabilities(
        self, spark, request, tables
    ):
        pairs = holder_linkage_model(spark, request.getfixturevalue(tables)).collect()
        assert len({(pair.acct_a, pair.acct_b) for pair in pairs}) == len(pairs)
        assert all(
            pair.acct_a < pair.acct_b and 0 <= pair.match_probability <= 1
            for pair in pairs
        )
