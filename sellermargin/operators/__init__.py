"""DataFrame operators: filters, line facts, roll-ups, ledger paging, checks and sketches."""
