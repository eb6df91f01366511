CASE WHEN {{}} <= 8 THEN '0–8' WHEN {{}} <= 16 THEN '9–16' WHEN {{}} <= 23 THEN '17–23' END
