"""Timetable analytics on Spark: room availability, course search and teaching reports built from course listings."""

__version__ = "0.1.0"
