"""Output sinks for jobs: tables, ledgers and the outbox. All writes are idempotent."""
