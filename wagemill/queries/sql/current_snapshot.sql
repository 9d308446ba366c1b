SELECT * FROM snapshot_rows
