SELECT nullif(COLUMNS(* EXCLUDE (arrived_at)), ''), arrived_at FROM card_txns
