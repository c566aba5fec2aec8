"""ledgerline: a PySpark library for a retail bank's lakehouse.

It lands core-banking change extracts and inbound feed files under declared
contracts, quarantines refused records, tokenises personal identifiers,
builds slowly changing history, converts money exactly at the rate in force,
reconciles settlements with the ledger, checks data quality and answers
business questions.  Every job is a composition of DataFrame operations.
"""

__version__ = "0.1.0"
