"""Definitions of the bank and loan migration jobs and the job entry points built on them."""
