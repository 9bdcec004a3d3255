-- needs: silver_transactions, silver_watchlist
-- Transactions whose normalized counterparty name equals a listed entity name.
SELECT t.transaction_id, t.account_id, t.counterparty_name, w.watchlist_id, w.entity_name_standardized, w.program
FROM silver_transactions t JOIN silver_watchlist w
  ON regexp_replace(upper(t.counterparty_name), '[^A-Z0-9]', '', 'g') = regexp_replace(upper(w.entity_name_standardized), '[^A-Z0-9]', '', 'g')
WHERE regexp_replace(upper(t.counterparty_name), '[^A-Z0-9]', '', 'g') <> ''
