"""Durable outputs of the feed: outbox, ledger and audit log."""
