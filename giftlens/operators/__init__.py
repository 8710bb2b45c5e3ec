"""DataFrame-to-DataFrame operators: ledger cleaning, donor history windows,
category encoders, donor profiles, background handling, imputation models
and reports."""
