"""Linking tool calls with their results, for chat training data.

Everything here is made of DataFrame functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawnstorm.llm.storage import save

# A string argument of this form stands for the result of another call.
REFERENCE = r"^\$\{([^}]+)\}$"
_REFERENCES = r'"\$\{([^}"]+)\}"'

# ``use`` tells the calls apart that share an ID in a conversation, from 1 by turn.
_KEY = ["conv_id", "call_id", "use"]
_NEEDED = ["conv_id", "needed", "needed_use"]


def _needs(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, use, needed, needed_use)``: the calls whose results a call uses.

    Of an ID used several times that is the last call of an earlier turn, or else the first.
    """
    wanted = calls.select(*_KEY, "turn", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(_REFERENCES), 1))).alias("needed"), F.lit(None).cast("int").alias("made"))
    made = calls.select("conv_id", F.lit(None).cast("string").alias("call_id"), F.lit(None).cast("int").alias("use"), "turn", F.col("call_id").alias("needed"), F.col("use").alias("made"))
    same = Window.partitionBy("conv_id", "needed")
    # Within a turn, references come before calls.
    before = F.max("made").over(same.orderBy("turn", F.col("made").isNotNull()).rowsBetween(Window.unboundedPreceding, 0))
    found = wanted.union(made.select(wanted.columns)).withColumn("needed_use", F.coalesce(before, F.min("made").over(same)))
    return found.where("made is null and needed_use is not null").select(*_KEY, "needed", "needed_use")


def ordered_calls(calls: DataFrame) -> DataFrame:
    """``calls(conv_id, call_id, use, turn, arguments)`` with ``after_turn, after_step, circular``.

    Sorting a conversation by the first two puts every call after those whose
    results it uses. A call keeps its own turn unless it uses a later one; then
    it moves just behind it. Each pass moves the calls that still stand too early.
    A call that has moved more often than its conversation has moved calls
    depends on itself, directly or not; it and what waits for it are ``circular``.
    """
    needs = save(_needs(calls), "call-needs")
    places = save(calls.select(*_KEY, F.struct(F.col("turn").alias("turn"), F.lit(0).cast("long").alias("step")).alias("place"), F.lit(False).alias("moved"), F.lit(False).alias("circular")), "call-places")
    while True:
        behind = F.struct(F.col("place.turn").alias("turn"), (F.col("place.step") + 1).alias("step"))
        needed = places.select("conv_id", F.col("call_id").alias("needed"), F.col("use").alias("needed_use"), behind.alias("behind"), F.col("circular").alias("stuck"))
        earliest = needs.join(needed, _NEEDED).groupBy(*_KEY).agg(F.max("behind").alias("behind"), F.max("stuck").alias("stuck"))
        early = save(earliest.join(places.where("not circular"), _KEY).where(F.col("stuck") | (F.col("behind") > F.col("place"))).select(*_KEY, "behind", "stuck"), "early-calls")
        if early.isEmpty():
            return calls.join(places.select(*_KEY, F.col("place.turn").alias("after_turn"), F.col("place.step").alias("after_step"), "circular"), _KEY)
        places = places.join(early, _KEY, "left").select(*_KEY, F.greatest("behind", "place").alias("place"), (F.col("moved") | F.col("behind").isNotNull()).alias("moved"), (F.col("circular") | F.coalesce("stuck", F.lit(False))).alias("circular"))
        moves = places.where("moved").groupBy("conv_id").agg(F.count("*").alias("moves"))
        places = save(places.join(moves, "conv_id", "left").withColumn("circular", F.col("circular") | F.coalesce(F.col("place.step") > F.col("moves"), F.lit(False))).drop("moves"), "call-places")


def _kind(value: Column) -> Column:
    """JSON Schema's name for the type of a variant value."""
    name = F.schema_of_variant(value)
    return (
        F.when(name == "STRING", "string").when(name == "BIGINT", "integer").when(name == "BOOLEAN", "boolean").when(name == "VOID", "null")
        .when(name.startswith("ARRAY"), "array").when(name.startswith("OBJECT"), "object").otherwise("number")
    )


def argument_problems(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``calls(name, arguments, ...)`` with ``problems``, empty for valid calls, and ``canonical``.

    ``schemas`` has ``(name, parameter, type, required)`` with JSON Schema types.
    An integer also counts as a number, and a reference to another call's result
    as any type. ``canonical`` is the arguments as JSON with sorted keys and no
    spaces, null where they are no JSON object.
    """
    entry = F.struct("parameter", "type", "required")
    known = schemas.where("name is not null and parameter is not null").groupBy("name").agg(F.array_sort(F.collect_set(entry)).alias("parameters"))
    parsed = calls.join(known, "name", "left").withColumn("parsed", F.try_parse_json("arguments"))
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    given = F.when(is_object, F.col("parsed")).try_cast("map<string, variant>")
    parsed = parsed.withColumn("given", given)

    def of_parameter(p: Column) -> Column:
        value = F.col("given")[p["parameter"]]
        kind = _kind(value)
        fits = (kind == p["type"]) | ((kind == "integer") & (p["type"] == "number")) | value.try_cast("string").rlike(REFERENCE)
        absent = ~F.map_contains_key("given", p["parameter"])
        return F.when(absent & p["required"], F.concat(F.lit("missing "), p["parameter"])).when(~absent & ~F.coalesce(fits, F.lit(False)), F.concat(F.lit("not "), p["type"], F.lit(": "), p["parameter"]))

    names = F.transform("parameters", lambda p: p["parameter"])
    extra = F.transform(F.array_sort(F.array_except(F.map_keys("given"), names)), lambda k: F.concat(F.lit("unknown "), k))
    checked = F.concat(F.filter(F.transform("parameters", of_parameter), lambda p: p.isNotNull()), extra)
    problems = F.when(~is_object, F.array(F.lit("arguments are no JSON object"))).when(F.col("parameters").isNull(), F.array(F.lit("unknown tool"))).otherwise(checked)
    return parsed.withColumn("problems", problems).withColumn("canonical", F.when(is_object, F.to_json("parsed"))).drop("parsed", "given", "parameters")


def _numbered(messages: DataFrame) -> DataFrame:
    """Distinct ``messages`` with ``use``, which a call shares with its result, and ``times``.

    Calls of one ID without a result between them get the results that follow in
    the same order. Results before the first call come last among those of that call.
    """
    once = messages.groupBy("conv_id", "call_id", "turn", "kind", "name", "arguments", "content").agg(F.count("*").alias("times"))
    same = Window.partitionBy("conv_id", "call_id")
    in_order = same.orderBy("turn", "kind", "name", "arguments", "content")
    is_call = F.col("kind") == "call"
    so_far = F.count(F.when(is_call, 1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    placed = once.withColumns({"so_far": so_far, "previous": F.lag("kind").over(in_order)})
    # A round begins with the first call and with each call that follows a result.
    begins = is_call & (F.col("so_far") > 1) & (F.col("previous") == "result")
    placed = placed.withColumn("round", F.count(F.when(begins, 1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min(F.when(is_call, F.col("so_far"))).over(Window.partitionBy("conv_id", "call_id", "round"))
    place = F.row_number().over(Window.partitionBy("conv_id", "call_id", "round", "kind").orderBy(F.col("so_far") == 0, "turn", "name", "arguments", "content"))
    calls = F.count(F.when(is_call, 1)).over(Window.partitionBy("conv_id", "call_id", "round"))
    # A result beyond the calls of its round has none; negative numbers keep it apart.
    spare = -F.row_number().over(Window.partitionBy("conv_id", "call_id", "kind").orderBy("turn", "content"))
    return placed.withColumns({"first": first, "place": place, "held": calls, "spare": spare}).withColumn("use", F.when(F.col("place") <= F.col("held"), F.col("first") + F.col("place") - 1).otherwise(F.col("spare")).cast("int"))


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call or unanswered-for result of ``messages``, linked, ordered, checked and serialised.

    ``messages`` has ``(conv_id, turn, kind, call_id, name, arguments, content)`` with
    kind ``call`` or ``result``. Only exact repeats are merged; ``calls`` and
    ``results`` say how often each occurs. If an ID is used again in a
    conversation, ``use`` numbers its calls by turn, each linked with its own
    result; it is negative for results beyond the calls. Messages without a
    conversation or an ID cannot be linked; each distinct one gets a row of its own,
    with ``#``, its kind and a hash behind its ID. ``status`` is ``linked``, ``no result`` or
    ``no call``; ``message`` is the call with its result as canonical JSON.
    """
    # As JSON, a value keeps its column apart from nulls beside it.
    whole = F.to_json(F.struct("turn", "name", "arguments", "content"))
    own = F.concat(F.coalesce("call_id", F.lit("")), F.lit("#"), F.col("kind"), F.lit("-"), F.hex(F.xxhash64(whole)))
    linkable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    keyed = messages.withColumns({"call_id": F.when(linkable, F.col("call_id")).otherwise(own), "conv_id": F.coalesce(F.col("conv_id").cast("long"), F.lit(-1)), "turn": F.coalesce(F.col("turn").cast("long"), F.lit(-1))})
    numbered = save(_numbered(keyed.where("kind in ('call', 'result')")), "tool-messages")
    calls = numbered.where("kind = 'call'").select(*_KEY, "turn", "name", "arguments", F.col("times").alias("calls"))
    checked = argument_problems(ordered_calls(calls), schemas)
    results = numbered.where("kind = 'result'").select(*_KEY, F.struct("turn", "content").alias("result"), F.col("times").alias("results"))
    both = checked.join(results, _KEY, "full")
    status = F.when(F.col("calls").isNull(), "no call").when(F.col("results").isNull(), "no result").otherwise("linked")
    message = F.to_json(F.struct(F.coalesce("canonical", "arguments").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("result.content").alias("result")))
    return both.select(*_KEY, "name", status.alias("status"), "after_turn", "after_step", "circular", "problems", F.coalesce("calls", F.lit(0)).alias("calls"), F.coalesce("results", F.lit(0)).alias("results"), message.alias("message"))
