"""loanroll: the daily loan-collections report as Spark DataFrame jobs.

For a report date it refreshes yesterday's contract report: each pooled
contract's days past due are projected to month end, labelled resolved or
unresolved and given a roll direction; cash-in-hand and manual corrections
are applied; newly bounced contracts are appended; and eligible instalment
and penalty collections from two payment feeds are totalled.

Modules:
    functions   Column expressions for dates, numbers, text and buckets.
    operators   DataFrame steps: delinquency, corrections, payments, report.
    sources     Readers (Parquet, CSV, xlsx, control tabs, manifest) and the
                date-partitioned report sink.
    plans       Query entry points and the daily/backfill jobs.
    streaming   Running collection totals over payment files as they land.
"""

__version__ = "0.1.0"
