SELECT *, created_at::DATE AS txn_date FROM txn_log
