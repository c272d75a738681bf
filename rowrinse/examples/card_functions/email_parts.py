def email_parts(email):
    """Split an email address into mailbox and host at the last @. Return None if there is no @."""
    mailbox, separator, host = (email or "").rpartition("@")
    return {"mailbox": mailbox, "host": host} if separator else None
