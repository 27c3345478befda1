SELECT * EXCLUDE (cutoff) FROM monthly_credit_features WHERE cutoff = DATE '2024-12-31'
