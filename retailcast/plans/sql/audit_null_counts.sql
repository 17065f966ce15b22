SELECT *
FROM (SELECT count(*) - count(COLUMNS(*)) FROM reports)
UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
