SELECT txn_id, _row_hash, if(survives, coalesce(reason, 'accepted'), 'duplicate') AS outcome
FROM judged_transactions
