SELECT year || month AS semester FROM range(2007, 2022) AS years(year), (VALUES ('01'), ('09')) AS months(month)
