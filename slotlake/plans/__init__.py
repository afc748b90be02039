"""Multi-step jobs: full builds, backfills, repairs and ledger maintenance."""
