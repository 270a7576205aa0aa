SELECT 'rooms' AS table_name, count(*) AS n_rows FROM {{room_profile}}
UNION ALL SELECT 'days', count(*) FROM {{bookable_days}}
UNION ALL SELECT 'slots', 24
UNION ALL SELECT 'search_text', count(*) FROM {{search_text}}
UNION ALL SELECT 'occupancy', count(*) FROM {{slot_occupancy}}
UNION ALL SELECT 'availability', count(*) FROM {{room_availability}}
