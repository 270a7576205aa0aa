SELECT academic_year, lastname, firstname, code, schtype, actual AS students FROM {{roster_teaching}}
