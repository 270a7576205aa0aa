"""Predict the probability that a section reaches capacity.

The model is a logistic regression. Its features are historical fill rates for the same course and section type, and
the ratio of their historical enrolment to the section's capacity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.models import HOLDOUT_START_TERM
from termgrid.models.regression import fit
from termgrid.operators.enrolment import sections
from termgrid.sources.scratch import materialise

# Pseudo-count, in sections, used to smooth each course's historical rates towards the global rates.
PRIOR_SECTIONS = 2

_FEATURES = ("course_odds", "type_odds", "course_fill", "pressure", "is_new")
_OFFERING_KEYS = ["code", "schtype", "semester"]


def _prior_term_totals(labelled: DataFrame) -> DataFrame:
    """Return each offering's totals over earlier terms, by course (`course_*`) and by course and type (`type_*`)."""
    measures = {
        "sections": F.count("known_actual"),
        "full": F.expr("count_if(known_actual >= capacity)"),
        "fill": F.expr(
            "coalesce(sum(if(known_actual > capacity, 1, known_actual / capacity)), 0)"
        ),
        "students": F.expr("coalesce(sum(known_actual), 0)"),
    }
    offerings = labelled.groupBy(*_OFFERING_KEYS).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )

    def sum_prior_terms(name: str, keys: list[str]) -> Column:
        cumulative_window = Window.partitionBy(*keys).orderBy("semester")
        current_term_window = cumulative_window.rangeBetween(
            Window.currentRow, Window.currentRow
        )
        return F.sum(name).over(cumulative_window) - F.sum(name).over(
            current_term_window
        )

    groups = {"course": ["code"], "type": ["code", "schtype"]}
    return offerings.select(
        *_OFFERING_KEYS,
        *(
            sum_prior_terms(name, keys).alias(f"{group}_{name}")
            for group, keys in groups.items()
            for name in measures
        ),
    )


def full_risk(
    schedule: DataFrame, holdout_start: str = HOLDOUT_START_TERM
) -> DataFrame:
    """Return `is_full`, `probability` and `baseline` for sections with positive capacity from `holdout_start` onwards.

    The baseline is the fraction of training sections that are full. Holdout enrolment never leaks into the model.
    """
    is_training = F.col("semester") < holdout_start
    labelled = materialise(
        sections(schedule, F.min("schtype").alias("schtype"))
        .filter("capacity > 0")
        .withColumns(
            {
                "is_full": F.expr("actual >= capacity"),
                "known_actual": F.when(is_training, F.col("actual")),
            }
        )
    )
    total_count, full_count, mean_fill = (
        labelled.filter(is_training)
        .selectExpr("count(*)", "count_if(is_full)", "avg(least(actual / capacity, 1))")
        .first()
    )
    prior_rate = (full_count + 1) / (total_count + 2)
    prior_fill = mean_fill or 0.0

    def smoothed_rate_sql(group: str, measure: str, prior: float) -> str:
        return f"(({group}_{measure} + {PRIOR_SECTIONS * prior}D) / ({group}_sections + {PRIOR_SECTIONS}))"

    def log_odds_sql(group: str) -> str:
        return f"-ln(1 / {smoothed_rate_sql(group, 'full', prior_rate)} - 1)"

    examples = materialise(
        labelled.join(_prior_term_totals(labelled), _OFFERING_KEYS).selectExpr(
            "semester",
            "code",
            "crn",
            "is_full",
            f"{log_odds_sql('course')} AS course_odds",
            f"{log_odds_sql('type')} AS type_odds",
            f"{smoothed_rate_sql('course', 'fill', prior_fill)} AS course_fill",
            f"least(coalesce(try_divide(type_students, type_sections) / capacity, {prior_fill}D), 2) AS pressure",
            "double(course_sections = 0) AS is_new",
        )
    )
    historical_rate = F.expr("1 / (1 + exp(-course_odds))")
    probability = fit(
        examples.filter(is_training),
        _FEATURES,
        F.col("is_full"),
        historical_rate,
        family="binomial",
    )
    baseline = F.lit(full_count / total_count if total_count else prior_rate)
    return examples.filter(~is_training).select(
        "semester",
        "code",
        "crn",
        "is_full",
        probability.alias("probability"),
        baseline.alias("baseline"),
    )


def score(risks: DataFrame) -> DataFrame:
    """Return one row with the Brier score (mean squared error of the probability) of the model and the baseline."""
    return risks.selectExpr(
        "'brier_score' AS metric",
        "count(*) AS examples",
        "avg(pow(probability - int(is_full), 2)) AS model",
        "avg(pow(baseline - int(is_full), 2)) AS baseline",
    )
