"""Command-line interface for the timetable jobs.

Commands that write data print their output paths. Query commands print a preview, or write all rows with --out.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termgrid import plans, schemas
from termgrid.jobs import exports, ingest, lookups, merges, replies, reports
from termgrid.jobs import roster as roster_jobs
from termgrid.operators import (
    enrolment,
    graph,
    instructors,
    room_finder,
    room_planning,
    rooms,
    search,
    staffing,
)
from termgrid.operators.listings import CAMPUS_PREFIX
from termgrid.operators.rooms import RoomChoice
from termgrid.operators.workload import WORKLOAD_SINCE
from termgrid.session import start_session
from termgrid.sources import files, landing, snapshots
from termgrid.sources.scratch import temporary_tables
from termgrid.sources.tables import read_table, stream_table
from termgrid.sources.text_files import write_json
from termgrid.streaming import intake, refresh, room_replies, seats

PREVIEW_ROWS = 50

# Options that take a Parquet table path. Commands receive a DataFrame, streaming if the option starts with `incoming`.
_TABLES = {
    "schedule": schemas.SCHEDULE,
    "pages": schemas.PAGES,
    "polls": schemas.POLLS,
    "room_requests": schemas.ROOM_REQUESTS,
    "search_requests": schemas.SEARCH_REQUESTS,
    "roster": schemas.ROSTER,
    "uploads": schemas.ROSTER_UPLOADS,
    "patterns": schemas.STAFF_PATTERNS,
    "entry_courses": schemas.ENTRY_COURSES,
    "academic_years": schemas.ACADEMIC_YEARS,
    "inventory": schemas.ROOM_INVENTORY,
}

_HELP = {
    **{
        name: "a Parquet table, or the output folder of a job that wrote it"
        for name in _TABLES
    },
    **{f"incoming_{name}": "folder in which Parquet files land" for name in _TABLES},
    "uploads": "a Parquet table of uploads, or a path or glob ending in .csv",
    "out": "output folder",
    "store": "output folder that holds the snapshots",
    "terms": "comma-separated terms, or 'all' for winter and autumn of 2007 to 2021",
    "subjects": "comma-separated subjects; all if left out",
    "since": "first year or term",
    "interval": "how often to look for new files, like '2 hours'; runs once if left out",
    "term": "a term, like 202109",
    "hours": "how long the room is needed",
    "room": "text in the room's name; %% is any text and _ one character",
    "campus": "text in the campus label",
    "room_campus": f"text in the campus label of bookable rooms; else that of --campus, else '{rooms.MAIN_CAMPUS}'",
    "exclude_room": "pattern of room names that cannot be booked, like '61%%'; may be repeated",
    "weekdays": "allowed days, like MWF; R is Thursday",
    "capacity": "least number of seats",
    "after": "earliest start, like 9:30",
    "before": "latest end, like 17:00",
    "keywords": "words to look for; +word is required",
    "campus_prefix": "the text in front of the campus in a listing",
    "avoid": "comma-separated courses whose meetings to keep clear of, like 'csci3030, chem1010'",
    "flex": "least number of subjects that have used the room",
    "truncate": "drop a part slot from --hours instead of completing it",
    "lookup_tables": "output folder of lookups or publish, whose tables are used instead of deriving them again",
    "max_courses": "most courses that one search finds; 0 for all",
    "first_term": "first term of the reports; from 2015 if left out",
    "strict": "make +words bind all alternatives, not only the first",
    "per_section": "count each section once instead of each weekly meeting",
}

_LIVE_TABLES = {
    table.name: table
    for table in (
        intake.PAGE_INTAKE,
        seats.LATEST_SEATS,
        seats.SEAT_ALERTS,
        seats.DAILY_REGISTRATION,
    )
}

_COMMANDS: dict[str, Callable] = {}


def _register_command(name: str) -> Callable[[Callable], Callable]:
    """Register a command. The function's parameters become CLI options and its docstring becomes the help text."""
    return lambda handler: _COMMANDS.setdefault(name, handler)


@_register_command("land")
def _write_html_pages(pages: DataFrame, out: str) -> str:
    """Write pages as HTML files in per-term folders."""
    return f"{landing.land_pages(pages, out)} pages landed"


@_register_command("scan")
def _scan_html_pages(
    spark: SparkSession, folder: str, out: str, terms: str = "all"
) -> None:
    """Load HTML files from per-term folders into a pages table as a single crawl."""
    with snapshots.publication(spark, out) as draft:
        draft.write("pages", landing.as_crawl(landing.scan_pages(spark, folder, terms)))


@_register_command("bundle")
def _archive_pages(pages: DataFrame, out: str) -> str:
    """Add pages to a compacted archive (a few large files per term) that other commands accept as --pages."""
    return f"{landing.compact_pages(pages, out)} pages bundled"


@_register_command("ingest")
def _ingest(
    pages: DataFrame,
    out: str,
    terms: str | None = None,
    subjects: str | None = None,
    campus_prefix: str = CAMPUS_PREFIX,
) -> None:
    """Load the latest crawl of each term into a timetable."""
    ingest.ingest_schedule(pages, out, terms, subjects, campus_prefix)


@_register_command("publish")
def _publish(
    pages: DataFrame,
    store: str,
    bookable: RoomChoice,
    terms: str = "all",
    subjects: str | None = None,
    campus_prefix: str = CAMPUS_PREFIX,
) -> str:
    """Load pages, build the lookup tables, and publish the results as the current snapshot."""
    return ingest.publish_snapshot(
        pages, store, terms, subjects, campus_prefix, bookable
    ).version


@_register_command("publish-timetable")
def _publish_timetable(schedule: DataFrame, store: str, bookable: RoomChoice) -> str:
    """Publish an existing timetable and its lookup tables as the current snapshot."""
    return ingest.publish_timetable(schedule, store, bookable).version


@_register_command("index")
def _index_snapshot(spark: SparkSession, store: str) -> str:
    """Index the current snapshot for batch serving, and enable indexing for future snapshots."""
    return lookups.index_snapshot(spark, store).version


@_register_command("version")
def _get_snapshot_version(spark: SparkSession, store: str) -> str:
    """Print the version of the current snapshot."""
    return snapshots.current_snapshot(spark, store).version


@_register_command("path")
def _get_output_paths(spark: SparkSession, store: str, name: str) -> str:
    """Print the paths of a job output in the current snapshot."""
    return "\n".join(snapshots.current_snapshot(spark, store).paths(name))


@_register_command("show")
def _show_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read an output table of a batch or streaming job."""
    if name in _LIVE_TABLES and files.exists(spark, f"{store}/{name}"):
        return _LIVE_TABLES[name].read(spark, store)
    return snapshots.current_snapshot(spark, store).read(name)


@_register_command("superseded")
def _list_superseded_paths(spark: SparkSession, store: str) -> str:
    """List paths referenced only by older snapshots, for a retention job to expire."""
    return "\n".join(snapshots.superseded_paths(spark, store))


@_register_command("lookups")
def _rebuild_lookups(schedule: DataFrame, out: str, bookable: RoomChoice) -> None:
    """Rebuild the six lookup tables."""
    lookups.build_lookup_tables(schedule, out, bookable)


@_register_command("export")
def _export(schedule: DataFrame, out: str) -> None:
    """Export the timetable as semicolon-separated text."""
    exports.export_schedule(schedule, out)


@_register_command("extract")
def _extract(
    schedule: DataFrame, out: str, subjects: str | None = None, terms: str = "all"
) -> None:
    """Write a copy of the timetable filtered by subject and term."""
    exports.extract_subjects(schedule, out, subjects, terms)


@_register_command("upsert-sections")
def _upsert_sections(
    schedule: DataFrame,
    pages: DataFrame,
    store: str,
    campus_prefix: str = CAMPUS_PREFIX,
) -> None:
    """Upsert crawled sections into an existing timetable."""
    merges.upsert_sections(schedule, pages, store, campus_prefix)


@_register_command("apply-polls")
def _apply_polls(schedule: DataFrame, polls: DataFrame, store: str) -> None:
    """Update the seat counts in an existing timetable from polls."""
    merges.apply_seat_polls(schedule, polls, store)


@_register_command("free-rooms")
def _find_free_rooms(
    schedule: DataFrame,
    term: str,
    bookable: RoomChoice,
    hours: float = 1.0,
    avoid: str = "",
    room: str = "",
    campus: str = "",
    weekdays: str = "",
    flex: int = 0,
    capacity: int = 0,
    after: str = "",
    before: str = "",
    truncate: bool = False,
    lookup_tables: str = "",
) -> DataFrame:
    """Find rooms that are free for a given duration."""
    query = room_finder.RoomSearch(
        term,
        hours,
        avoid,
        room,
        campus,
        weekdays,
        flex,
        capacity,
        after,
        before,
        truncate,
    )
    if not lookup_tables:
        return room_finder.free_rooms(
            schedule, query, rooms.room_profile(schedule, *bookable)
        )
    snapshot = snapshots.current_snapshot(schedule.sparkSession, lookup_tables)
    return room_finder.free_rooms(
        schedule, query, snapshot.read("rooms"), snapshot.read("days")
    )


@_register_command("search")
def _search(
    schedule: DataFrame,
    term: str,
    keywords: str,
    strict: bool = False,
    max_courses: int = search.MAX_COURSES,
    lookup_tables: str = "",
) -> DataFrame:
    """Search courses by keyword and list their meetings."""
    spark = schedule.sparkSession
    search_text = (
        snapshots.current_snapshot(spark, lookup_tables).read("search_text")
        if lookup_tables
        else None
    )
    return search.search_courses(
        schedule, term, keywords, strict, max_courses or None, search_text
    )


@_register_command("room-replies")
def _process_room_requests(
    room_requests: DataFrame, schedule: DataFrame, out: str, bookable: RoomChoice
) -> None:
    """Process a batch of free-room requests."""
    replies.reply_to_room_requests(room_requests, schedule, out, bookable)


@_register_command("search-replies")
def _process_search_requests(
    search_requests: DataFrame,
    schedule: DataFrame,
    out: str,
    strict: bool = False,
    max_courses: int = search.MAX_COURSES,
) -> None:
    """Process a batch of keyword search requests."""
    replies.reply_to_searches(
        search_requests, schedule, out, strict, max_courses or None
    )


@_register_command("serve")
def _serve(
    store: str,
    room_requests: DataFrame,
    search_requests: DataFrame,
    out: str,
    max_courses: int = search.MAX_COURSES,
) -> None:
    """Serve batches of room and search requests using only the current snapshot."""
    replies.reply_from_snapshot(
        store, room_requests, search_requests, out, max_courses or None
    )


@_register_command("book-rooms")
def _book_rooms(
    room_requests: DataFrame, schedule: DataFrame, out: str, bookable: RoomChoice
) -> None:
    """Book rooms for a batch of requests, giving priority to earlier requests."""
    replies.write_bookings(room_requests, schedule, out, bookable)


@_register_command("audit-rooms")
def _audit_rooms(schedule: DataFrame, inventory: DataFrame) -> DataFrame:
    """Audit the timetable against the room inventory."""
    return room_planning.inventory_audit(schedule, inventory).orderBy("room")


@_register_command("timetable")
def _list_instructor_timetables(
    schedule: DataFrame, subject: str = "", name: str = ""
) -> DataFrame:
    """List instructor timetables ordered by weekday and time."""
    return instructors.instructor_timetable(schedule, subject, name)


@_register_command("plan-students")
def _plan_student_timetables(
    schedule: DataFrame, out: str, terms: str | None = None, subjects: str | None = None
) -> None:
    """Select sections that maximise the number of courses students can take, per subject and year of study."""
    reports.write_student_timetables(schedule, out, terms, subjects)


@_register_command("growth")
def _compare_subject_growth(
    schedule: DataFrame,
    entry_courses: DataFrame,
    since: str = enrolment.GROWTH_START_YEAR,
    subjects: str | None = None,
) -> DataFrame:
    """Compare growth across subjects."""
    return enrolment.subject_growth(schedule, entry_courses, since, subjects).orderBy(
        "subject", "metric", "period"
    )


@_register_command("cohorts")
def _count_cohort_students(
    schedule: DataFrame, patterns: DataFrame, subjects: str | None = None
) -> DataFrame:
    """Count the students taught per year by each subject's instructor cohort."""
    return staffing.cohort_students(schedule, patterns, subjects=subjects).orderBy(
        "subject", "calendar_year"
    )


@_register_command("staffing")
def _report_staffing_mix(
    schedule: DataFrame,
    patterns: DataFrame,
    after_term: str = enrolment.GROWTH_START_YEAR,
    subjects: str | None = None,
) -> DataFrame:
    """Count the courses taught by core staff and by sessional instructors."""
    return staffing.staffing_mix(schedule, patterns, after_term, subjects).orderBy(
        "subject", "semester", "staff_class"
    )


@_register_command("staffing-reports")
def _write_staffing_reports(
    schedule: DataFrame,
    patterns: DataFrame,
    out: str,
    subjects: str | None = None,
    first_term: str | None = None,
) -> None:
    """Write reports on course offerings, sessional reliance per course, staffing mix and cohorts."""
    reports.staffing_reports(schedule, patterns, out, subjects, first_term)


@_register_command("edges")
def _list_instructor_pairs(
    schedule: DataFrame, since: str = graph.GRAPH_START_TERM
) -> DataFrame:
    """List the pairs of instructors who have taught the same courses."""
    return graph.instructor_edges(
        graph.get_teaching_assignments(schedule, since, keep_blank=True)
    )


@_register_command("load-roster")
def _load_roster(uploads: DataFrame, out: str) -> None:
    """Load roster files, rejecting those that fail validation."""
    roster_jobs.load_roster(uploads, out)


@_register_command("upsert-roster")
def _upsert_roster(roster: DataFrame, uploads: DataFrame, store: str) -> None:
    """Upsert roster files into an existing roster."""
    roster_jobs.upsert_roster(roster, uploads, store)


@_register_command("workload")
def _write_workload_reports(
    schedule: DataFrame,
    roster: DataFrame,
    academic_years: DataFrame,
    out: str,
    since: str = WORKLOAD_SINCE,
    per_section: bool = False,
) -> None:
    """Write the five teaching-workload reports."""
    reports.workload_reports(schedule, roster, academic_years, out, since, per_section)


@_register_command("refresh")
def _refresh(
    incoming_pages: DataFrame,
    schedule: DataFrame,
    store: str,
    bookable: RoomChoice,
    interval: str = "",
    campus_prefix: str = CAMPUS_PREFIX,
) -> StreamingQuery:
    """Refresh the published timetable as new crawls arrive."""
    return refresh.keep_timetable_current(
        incoming_pages, schedule, store, interval, campus_prefix, bookable
    )


@_register_command("watch-intake")
def _watch_intake(
    incoming_pages: DataFrame, store: str, interval: str = ""
) -> StreamingQuery:
    """Track the progress of each crawl as its pages arrive."""
    return intake.PAGE_INTAKE.keep(incoming_pages, store, interval)


@_register_command("watch-seats")
def _watch_seats(
    incoming_polls: DataFrame, store: str, interval: str = ""
) -> StreamingQuery:
    """Maintain the latest seat counts for each section."""
    return seats.LATEST_SEATS.keep(incoming_polls, store, interval)


@_register_command("watch-alerts")
def _watch_alerts(
    incoming_polls: DataFrame, store: str, interval: str = ""
) -> StreamingQuery:
    """Record when sections fill up and reopen."""
    return seats.SEAT_ALERTS.keep(incoming_polls, store, interval)


@_register_command("watch-registration")
def _watch_registration(
    incoming_polls: DataFrame, store: str, interval: str = ""
) -> StreamingQuery:
    """Maintain daily registration metrics per subject."""
    return seats.DAILY_REGISTRATION.keep(incoming_polls, store, interval)


@_register_command("watch-requests")
def _watch_requests(
    incoming_room_requests: DataFrame,
    schedule: DataFrame,
    out: str,
    bookable: RoomChoice,
    interval: str = "",
) -> StreamingQuery:
    """Process free-room requests as they arrive."""
    return room_replies.keep_replying(
        incoming_room_requests, schedule, out, interval, bookable
    )


@_register_command("query")
def _run_query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a predefined query, such as rooms.room_utilisation, on a folder of input tables."""
    queries = plans.catalog()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}; choose from: {', '.join(queries)}"
        )
    return queries[name](spark, data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termgrid", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        signature = inspect.signature(handler)
        for option, parameter in signature.parameters.items():
            flag = f"--{option.replace('_', '-')}"
            help_text = _HELP.get(option)
            default = parameter.default
            if parameter.annotation is RoomChoice:
                subparser.add_argument("--room-campus", help=_HELP["room_campus"])
                subparser.add_argument(
                    "--exclude-room",
                    action="append",
                    default=[],
                    help=_HELP["exclude_room"],
                )
            elif default is False:
                subparser.add_argument(flag, action="store_true", help=help_text)
            elif default is not parameter.empty:
                subparser.add_argument(
                    flag,
                    type=str if default is None else type(default),
                    default=default,
                    help=help_text,
                )
            elif option != "spark":
                subparser.add_argument(flag, required=True, help=help_text)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--out", help="folder in which to write all rows as JSON"
            )
    return parser


def _open(spark: SparkSession, option: str, value: object) -> object:
    """Load a table option's path as a batch or streaming DataFrame. Other option values are returned unchanged."""
    if option == "uploads" and value.endswith(".csv"):
        return roster_jobs.read_roster_files(spark, value)
    if option in _TABLES and snapshots.latest_version(spark, value):
        return (
            snapshots.current_snapshot(spark, value)
            .read(option)
            .select(*_TABLES[option].names)
        )
    if option.startswith("incoming_"):
        return stream_table(spark, value, _TABLES[option.removeprefix("incoming_")])
    return read_table(spark, value, _TABLES[option]) if option in _TABLES else value


def _handle_result(
    spark: SparkSession, result: StreamingQuery | DataFrame | str | None, args: dict
) -> None:
    """Await, write or print a command's result based on its type. None means its outputs are already published."""
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args["out"]:
        with snapshots.publication(spark, args["out"]) as draft:
            write_json(draft.new_path(args["command"]), result)
        print(draft.path(args["command"]))
    elif isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=False)
    elif result is None:
        snapshot = snapshots.current_snapshot(spark, args.get("out") or args["store"])
        print(
            "\n".join(
                path
                for name in sorted(snapshot.outputs)
                for path in snapshot.paths(name)
            )
        )
    else:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("termgrid").setLevel(logging.INFO)
    handler = _COMMANDS[args["command"]]
    settings = dict(setting.partition("=")[::2] for setting in args["conf"])
    spark = args["spark"] = SparkSession.getActiveSession() or start_session(
        settings=settings
    )
    if "room_campus" in args:
        campus = args["room_campus"] or args.get("campus") or rooms.MAIN_CAMPUS
        args["bookable"] = RoomChoice(campus, args["exclude_room"])
    try:
        with temporary_tables(spark):
            kwargs = {
                name: _open(spark, name, args[name])
                for name in inspect.signature(handler).parameters
            }
            _handle_result(spark, handler(**kwargs), args)
    except (FileNotFoundError, ValueError, snapshots.PublicationConflict) as error:
        raise SystemExit(f"termgrid: {error}") from error
