"""Course version history and prerequisite analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.functions.codes import COURSE_CODE_PATTERN, extract_requisite_courses
from termgrid.operators.skew import join_summary
from termgrid.sources.scratch import materialise

# Matches one token of a prerequisite rule: a quoted course code, and/or, or any other non-whitespace character.
RULE_TOKEN_PATTERN = rf'(?U)"{COURSE_CODE_PATTERN}"|(?i:and|or)|\S'

# For rules with no parentheses and courses encoded as 0 or 1: match a well-formed rule and a true rule, respectively.
_FLAT_RULE_PATTERN = "[01](?:[&|][01])*+"
_TRUE_RULE_PATTERN = r"(?:\A|\|)1(?:&1)*+(?:\||\z)"


def build_course_history(schedule: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each course's title and prerequisites, with the term range of each version.

    If sections disagree within a term, the value listed by the most sections is used.
    """
    value_counts = (
        schedule.selectExpr(
            "code",
            "semester",
            "crn",
            "stack(2, 'title', title, 'prereq', prereq) AS (field, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy("code", "semester", "field", "value")
        .agg(F.countDistinct("crn").alias("sections"))
    )
    most_common_values = (
        F.expr(
            f"min(if(field = '{field}', struct(-sections, value), NULL)).value AS {field}"
        )
        for field in ("title", "prereq")
    )
    course_window = Window.partitionBy("code")
    tracked_fields = F.struct("title", "prereq")
    return (
        value_counts.groupBy("code", "semester")
        .agg(*most_common_values)
        .withColumn(
            "is_new",
            ~F.lag(tracked_fields)
            .over(course_window.orderBy("semester"))
            .eqNullSafe(tracked_fields),
        )
        .withColumn(
            "version",
            F.count_if("is_new").over(course_window.orderBy("semester")).cast("int"),
        )
        .groupBy("code", "version", "title", "prereq")
        .agg(
            F.min("semester").alias("first_term"),
            F.max("semester").alias("last_term"),
            F.count("*").alias("n_terms"),
        )
        .withColumn(
            "is_current", F.col("version") == F.max("version").over(course_window)
        )
    )


def _distinct_prerequisite_rules(schedule: DataFrame) -> DataFrame:
    return materialise(schedule.select("semester", "code", "prereq").distinct())


def prerequisite_edges(schedule: DataFrame) -> DataFrame:
    """Return each course's prerequisites as of its latest term, with the term each prerequisite was last offered."""
    rules = _distinct_prerequisite_rules(schedule)
    last_offered = rules.groupBy("code").agg(F.max("semester").alias("semester"))
    latest_rules = rules.join(
        last_offered, ["code", "semester"], "left_semi"
    ).withColumnRenamed("semester", "as_of_term")
    edges = latest_rules.select(
        "code",
        F.explode(extract_requisite_courses("prereq")).alias("required_code"),
        "as_of_term",
    ).distinct()
    enriched_edges = join_summary(
        edges,
        last_offered.toDF("required_code", "required_last_offered"),
        "required_code",
        "left",
    )
    return enriched_edges.select(
        "code", "required_code", "as_of_term", "required_last_offered"
    )


def _evaluate_rule(rule: Column) -> Column:
    """Evaluate a rule encoded with `0 1 & | ( )`, scanning left to right and reducing each group at its closing `)`."""
    innermost_group_pattern = rf"\(({_FLAT_RULE_PATTERN})\)\z"

    def reduce_group(acc: Column, segment: Column) -> Column:
        text = F.concat(acc, segment)
        value = F.when(
            F.regexp_extract(text, innermost_group_pattern, 1).rlike(
                _TRUE_RULE_PATTERN
            ),
            "1",
        ).otherwise("0")
        return F.regexp_replace(text, F.lit(innermost_group_pattern), value)

    def evaluate_flat_rule(flat_rule: Column) -> Column:
        is_valid = flat_rule.rlike(rf"\A{_FLAT_RULE_PATTERN}\z")
        return (
            F.when(~is_valid, "unreadable")
            .when(flat_rule.rlike(_TRUE_RULE_PATTERN), "met")
            .otherwise("unmet")
        )

    return F.aggregate(
        F.split(rule, r"(?<=\))"), F.lit(""), reduce_group, evaluate_flat_rule
    )


def check_prerequisites(schedule: DataFrame) -> DataFrame:
    """Label each term's prerequisite rules "met" or "unmet" based on the courses offered in earlier terms.

    A rule is "unreadable" unless it contains only quoted courses joined by `and` and `or`, with balanced parentheses.
    """

    def encode_token(token: Column) -> Column:
        first_offered = F.try_element_at("first_offered", F.btrim(token, F.lit('"')))
        return (
            F.when(token.isin("(", ")"), token)
            .when(F.length(token) == 1, "?")
            .when(
                token.startswith('"'),
                F.when(first_offered < F.col("semester"), "1").otherwise("0"),
            )
            .when(token.rlike("(?i)and"), "&")
            .otherwise("|")
        )

    rules = _distinct_prerequisite_rules(schedule)
    non_null_rules = rules.filter("prereq IS NOT NULL")
    first_terms = (
        non_null_rules.select("prereq")
        .distinct()
        .withColumn("code", F.explode(extract_requisite_courses("prereq")))
        .join(rules.groupBy("code").agg(F.min("semester").alias("first_term")), "code")
        .groupBy("prereq")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("code", "first_term"))).alias(
                "first_offered"
            )
        )
    )
    encoded_rule = F.array_join(
        F.transform(
            F.regexp_extract_all("prereq", F.lit(RULE_TOKEN_PATTERN), 0), encode_token
        ),
        "",
    )
    enriched_rules = join_summary(non_null_rules, first_terms, "prereq", "left")
    return enriched_rules.select(
        "semester", "code", "prereq", _evaluate_rule(encoded_rule).alias("verdict")
    )
