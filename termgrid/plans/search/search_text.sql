SELECT semester, code, title, concat_ws(' ', replace(code, ' ', ''), title, room, instructor, schtype) AS search_text
FROM class_schedule
