"""The case sample: disputes taken from another support system, with all that happened in them.

One record table holds every kind of event in a struct of its own, so a typed table reads that struct
alone. Lists and objects arrive as JSON text and whole numbers as doubles. Text that is not valid JSON
becomes NULL; the rest of its row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

c = F.col

LISTS = {
    "sample_turns": ("evidence_ids",), "sample_identity_checks": ("questions",), "sample_routing_steps": ("inputs_used",),
    "sample_copilot_queries": ("tables_read", "columns_read"), "sample_signals": ("evidence_case_ids",),
    "review_labels": ("expected_actions", "needs_person_reasons"), "review_timeline": ("evidence_ids",),
}
OBJECTS = {"sample_tool_calls": ("params", "state_change"), "sample_approvals": ("params",), "sample_signals": ("scope",)}
WHOLE_NUMBERS = {
    "sample_identity_checks": ("correct", "attempt"), "sample_tool_calls": ("retry_count", "latency_ms"), "sample_case_closes": ("csat",),
    "sample_signals": ("support_cases", "support_analysts"), "review_labels": ("rank",),
}
LINEAGE = ("_batch_id", "_source_sha256", "_contract_version", "_ingested_at")
WARM_UP, REPLAY = "arranque", "reproduccion"  # the two splits, as the evaluation data names them
PORTUGUESE_COHORT = "idioma_pt"  # stress test of the cases held in Portuguese, as the labels name it


def text_list(text: Column) -> Column:
    """A JSON list of texts as an array; NULL for anything else."""
    return F.when(F.trim(text).startswith("["), F.from_json(text, "array<string>"))


def json_object(text: Column) -> Column:
    """The text of a JSON object in normal form; NULL for anything else."""
    return F.when(F.trim(text).startswith("{"), F.to_json(F.try_parse_json(text)))


def typed_records(records: DataFrame, record_type: str) -> DataFrame:
    """The records of one type with their own fields and the lineage as columns."""
    own = records.where(c("record_type") == record_type).select(f"{record_type}.*", *LINEAGE)
    how = {name: text_list for name in LISTS.get(record_type, ())} | {name: json_object for name in OBJECTS.get(record_type, ())}
    how |= {name: lambda x: x.cast("int") for name in WHOLE_NUMBERS.get(record_type, ())}
    return own.withColumns({name: convert(c(name)) for name, convert in how.items()})


def labels(notes: DataFrame) -> DataFrame:
    """The reviewer's answer per case; unreadable times and amounts are NULL."""
    found = typed_records(notes, "review_labels")
    return found.withColumns({
        "opened_at": F.try_to_timestamp("opened_at").cast("timestamp_ntz"),
        "final_resolution_date": F.try_to_timestamp("final_resolution_date").cast("timestamp_ntz"),
        "amount_usd": c("amount_usd").cast("decimal(12,2)"),
    })


def replay_order(labelled: DataFrame) -> DataFrame:
    """Per labelled case, how many earlier ones an evaluation may use."""
    return labelled.select("case_id", "split", "rank", (c("rank") - 1).alias("prior_cases"))


def replay_split(cases: DataFrame, warm_up: int = 200) -> DataFrame:
    """``case_id``, ``replay_rank`` and ``split`` of all cases in order of opening, ties by id.

    The first ``warm_up`` cases may be learned from, the rest are replayed. Ranks are counted inside each
    hour and moved up by the cases of all hours before, so no task sorts all cases. Cases without an
    opening time come last.
    """
    placed = cases.select("case_id", "opened_at", F.coalesce(F.date_trunc("hour", c("opened_at").cast("timestamp_ntz")).cast("timestamp_ntz"),
                                                            F.lit("9999-12-31").cast("timestamp_ntz")).alias("hour"))
    hours = F.sort_array(F.collect_list(F.struct("hour", "n")))
    before = F.aggregate(hours, F.array().cast("array<struct<hour:timestamp_ntz,n:bigint,upto:bigint>>"), lambda done, h: F.concat(done, F.array(
        F.struct(h["hour"].alias("hour"), h["n"].alias("n"), (h["n"] + F.coalesce(F.try_element_at(done, F.lit(-1))["upto"], F.lit(0))).alias("upto")))))
    offsets = placed.groupBy("hour").agg(F.count("*").alias("n")).agg(before.alias("hours")).select(F.inline("hours")).select(
        "hour", (c("upto") - c("n")).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("hour").orderBy("opened_at", "case_id"))
    ranked = placed.withColumn("own", own).join(offsets, "hour").select("case_id", (c("own") + c("earlier")).alias("replay_rank"))
    return ranked.withColumn("split", F.when(c("replay_rank") <= warm_up, WARM_UP).otherwise(REPLAY))


def events_before_opening(cases: DataFrame, streams: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``entity``, ``id`` and ``case_id`` of events dated before their case opened; ``streams`` maps an entity to its table and id."""
    events = None
    for entity, (table, key) in streams.items():
        part = table.select(F.lit(entity).alias("entity"), c(key).alias("id"), "case_id", "event_time")
        events = part if events is None else events.unionByName(part)
    return events.join(cases.select("case_id", "opened_at"), "case_id").where("event_time < opened_at").select("entity", "id", "case_id")


def approval_violations(calls: DataFrame, approvals: DataFrame) -> DataFrame:
    """Calls that name a missing approval, approvals that name a missing call, and approved requests never executed."""
    def found(rows: DataFrame, key: str, violation: str) -> DataFrame:
        return rows.select(F.lit(violation).alias("violation"), c(key).alias("id"))

    no_approval = calls.where("approval_id is not null").join(approvals.select("approval_id"), "approval_id", "left_anti")
    no_call = approvals.where("executed_call_id is not null").join(calls.select(c("call_id").alias("executed_call_id")), "executed_call_id", "left_anti")
    return (found(no_approval, "call_id", "call_references_missing_approval")
            .unionByName(found(no_call, "approval_id", "approval_executes_missing_call"))
            .unionByName(found(approvals.where("decision = 'approved' and executed_call_id is null"), "approval_id", "approved_without_execution")))


def uncovered_cases(labelled: DataFrame, cases: DataFrame) -> DataFrame:
    """Cases without a label and labels without a case."""
    return cases.join(labelled, "case_id", "left_anti").select(F.lit("case_without_label").alias("violation"), "case_id").unionByName(
        labelled.join(cases, "case_id", "left_anti").select(F.lit("label_without_case").alias("violation"), "case_id"))


def differing_columns(left: DataFrame, right: DataFrame, key: str, pairs: dict[str, str]) -> DataFrame:
    """``key``, ``column_name``, ``left_value``, ``right_value`` wherever two tables disagree on a shared key.

    ``pairs`` maps columns of ``left`` to those of ``right``. NULL differs from any value and equals NULL.
    """
    names = list(enumerate(pairs.items()))
    both = left.select(key, *[c(a).alias(f"l{i}") for i, (a, _) in names]).join(right.select(key, *[c(b).alias(f"r{i}") for i, (_, b) in names]), key)
    unlike = [F.when(~c(f"l{i}").eqNullSafe(c(f"r{i}")), F.struct(
        F.lit(a).alias("column_name"), c(f"l{i}").cast("string").alias("left_value"), c(f"r{i}").cast("string").alias("right_value"))) for i, (a, _) in names]
    return both.select(key, F.explode(F.array_compact(F.array(*unlike))).alias("d")).select(key, "d.*")


def cohort_sizes(labelled: DataFrame, expected: dict[str, int]) -> DataFrame:
    """``check_name`` and ``n`` of the cohorts whose size is not the expected one, and of labels whose language belies their cohort."""
    in_cohort = F.coalesce(c("stress_test") == PORTUGUESE_COHORT, F.lit(False))
    portuguese = F.coalesce(c("language") == "pt", F.lit(False))
    sizes = labelled.agg(F.count("stress_test").alias("stress"), F.count_if(in_cohort).alias("portuguese"), F.count("hard_case").alias("hard"),
                         F.count_if(portuguese != in_cohort).alias("language_mismatch"))
    wanted = F.create_map(*[F.lit(x) for pair in ({"language_mismatch": 0} | expected).items() for x in pair])
    return sizes.unpivot([], sizes.columns, "check_name", "n").where(c("n") != wanted[c("check_name")])


def timeline_gaps(timeline: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``kind``, ``expected`` and ``actual`` of the kinds of events that the timeline does not hold as often as their tables.

    An approval is two events once it is decided.
    """
    expected = None
    for kind, table in tables.items():
        part = table.agg(F.count("*").alias("expected")).select(F.lit(kind).alias("kind"), "expected")
        expected = part if expected is None else expected.unionByName(part)
    actual = timeline.groupBy("kind").agg(F.count("*").alias("actual"))
    zero = F.lit(0).cast("bigint")
    return expected.join(actual, "kind", "full").select(
        "kind", F.coalesce("expected", zero).alias("expected"), F.coalesce("actual", zero).alias("actual")).where("expected != actual")
