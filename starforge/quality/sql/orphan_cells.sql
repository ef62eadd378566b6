-- The foreign key cells that name no loadable dimension row.
SELECT table_name, sk, column_name, cell
FROM built_cells f
ANTI JOIN (SELECT key_name, sk AS loadable_sk FROM built_cells GROUP BY ALL HAVING count(reason) = 0) d
  ON d.key_name = f.column_name AND loadable_sk::VARCHAR = cell
WHERE ends_with(column_name, '_sk') AND column_name != f.key_name
