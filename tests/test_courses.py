import ast
import re
from itertools import product
from random import Random

import pytest

from termgrid.operators import courses, prerequisite_graph
from termgrid.plans import courses as queries
from termgrid.plans import plain_sql
from tests.builders import row_multiset, read_rows, row, timetable, write_tables
from tests.comparison import assert_matches_sql


def verdict(rule: str, offered_codes: set[str]) -> str:
    """Evaluate a prerequisite rule with Python's parser, whose `and`/`or` precedence matches the rule grammar."""

    def evaluate(node):
        if isinstance(node, ast.BoolOp):
            return (all if isinstance(node.op, ast.And) else any)(
                [evaluate(value) for value in node.values]
            )
        if isinstance(node, ast.Constant):
            return node.value
        raise SyntaxError

    token_pattern = r'"[A-Z]+ [0-9]{4}U"|(?i:and|or)|[()]'
    if re.sub(token_pattern, "", rule).strip():
        return "unreadable"
    tokens = (
        str(token.strip('"') in offered_codes) if '"' in token else token.lower()
        for token in re.findall(token_pattern, rule)
    )
    try:
        return (
            "met"
            if evaluate(ast.parse(" ".join(tokens), mode="eval").body)
            else "unmet"
        )
    except SyntaxError:
        return "unreadable"


def expected_rule_results(rows):
    prior_codes = {
        term: {r["code"] for r in rows if r["semester"] < term}
        for term in {r["semester"] for r in rows}
    }
    rules = [
        key
        for key in row_multiset(rows, "semester", "code", "prereq")
        if key[2] is not None
    ]
    return {
        (term, code, rule, verdict(rule, prior_codes[term])): 1
        for term, code, rule in rules
    }


def test_rules_are_evaluated_as_boolean_expressions(spark, data_dir):
    result = queries.unmeetable_prerequisites(spark, data_dir)
    assert row_multiset(result, *result.columns) == expected_rule_results(
        read_rows(data_dir, "class_schedule")
    )


def test_all_short_rules_and_edge_cases_match_reference(spark):
    prior_course = '"OLD 1000U"'
    new_course = '"CSCI 1060U"'
    tokens = [prior_course, new_course, "AND", "or", "(", ")"]
    rules = [
        " ".join(rule_tokens)
        for size in range(6)
        for rule_tokens in product(tokens, repeat=size)
    ]
    rules += [
        "(" * 60 + prior_course + ")" * 60,
        f"({new_course} or " * 40 + prior_course + ")" * 40,
        f"{prior_course}\xa0and\n{prior_course}",
        f"{prior_course} & {prior_course}",
    ]
    rows = [
        row(semester="201509", code="OLD 1000U"),
        *(row(prereq=rule) for rule in rules),
    ]
    result = courses.check_prerequisites(timetable(spark, *rows))
    assert row_multiset(result, *result.columns) == expected_rule_results(rows)


@pytest.mark.parametrize("name", ["prerequisite_closure", "prerequisite_depth"])
def test_graph_queries_handle_long_chains_transitive_edges_and_cycles(
    spark, tmp_path, name
):
    edges = [(n + 1, n) for n in range(1000, 1020)] + [(1020, 1003), (1010, 9999)]
    edges += [(2000 + n, 2000 + (n + 1) % 5) for n in range(5)] + [
        (2002, 1005),
        (3000, 3000),
    ]
    edges += [(3000, 3500), (3500, 2001), (4000, 3000), (4000, 1020)]
    rng = Random(2)
    edges += [
        (rng.randrange(5000, 5100), rng.randrange(5000, 5100)) for _ in range(125)
    ]
    rows = [
        row(code=f"ART {code}U", prereq=f'("ART {required}U")')
        for code, required in edges
    ]
    data_dir = write_tables(tmp_path, {"class_schedule": rows})
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), data_dir, plain_sql(name)
    )


def test_depth_handles_large_cyclic_graph_without_transitive_closure(spark):
    spokes = spark.range(30_000)
    edges = spokes.selectExpr("string(id) AS code", "'hub' AS required_code").union(
        spokes.filter("id % 3 = 0").selectExpr("'hub'", "string(id)")
    )
    assert row_multiset(
        prerequisite_graph.prerequisite_depth(edges, edges), "status"
    ) == {
        ("on_cycle",): 10_001,
        ("behind_cycle",): 20_000,
    }
