"""Jobs that combine operators with I/O and ledger updates. Each job is safe to rerun."""
