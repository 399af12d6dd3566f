"""Finance bot operators: expense parsing, sessionization, the ledger and its reports."""
