"""The payout marts: daily restaurant settlements and monthly courier ledgers."""
