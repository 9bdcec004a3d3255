-- needs: bronze_transactions
-- Top 100 counterparties by row count, ties by ID.
SELECT counterparty_id, CAST(count(*) AS BIGINT) AS approx_count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, counterparty_id) AS INTEGER) AS rank
FROM bronze_transactions WHERE counterparty_id IS NOT NULL
GROUP BY counterparty_id
QUALIFY rank <= 100
