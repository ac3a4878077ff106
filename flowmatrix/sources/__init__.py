"""Reading and writing: tables, aggregate CSV files, capture store, history and ledger, snapshots, chart files."""
