"""Models trained on timetable data. Predictive models can be evaluated against a baseline on holdout terms."""

HOLDOUT_START_TERM = "202101"
