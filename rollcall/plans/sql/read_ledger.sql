-- The ledger rows as stored.
SELECT filename FROM processed_files
