SELECT *
FROM (SELECT table_name, sk, reason, column_name FROM built_cells WHERE reason IS NOT NULL
      UNION ALL
      SELECT table_name, sk, 'orphan', column_name FROM orphan_cells)
QUALIFY row_number() OVER (
    PARTITION BY table_name, sk ORDER BY list_position(['null', 'domain', 'orphan'], reason), column_name) = 1
