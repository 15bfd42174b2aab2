"""Launch requests turned into options, verdicts and broker client settings.

Arguments beginning with ``--`` are options; the text after ``--`` is cut at
its first ``=`` into name and value (no ``=`` gives an empty value). Names
are kept exactly as written. When a name repeats, the occurrence latest in
the arguments wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.sinks.catalog import ICEBERG_CATALOG_CLASS

SOURCE_FORMATS = ("file", "kafka", "rate")
SINK_FORMATS = ("file", "kafka", "iceberg", "console")
JOBS = ("simple_query", "wordcount_query")

# Options each connector needs, without their source-option-/sink-option- prefix.
SOURCE_REQUIRED = {
    "file": ("path", "schema", "max-files-per-trigger"),
    "kafka": ("bootstrap-servers", "subscribe", "starting-offsets"),
    "rate": ("rows-per-second",),
}
SINK_REQUIRED = {
    "file": ("path",),
    "kafka": ("bootstrap-servers", "topic"),
    "iceberg": ("table-name",),
}


def _options(args: Column) -> Column:
    """The options among ``args`` as an array of ``(name, value)``, each name once."""
    def named(arg: Column) -> Column:
        body = F.substr(arg, F.lit(3))
        name = F.split_part(body, F.lit("="), F.lit(1))
        return F.struct(name.alias("name"), F.substr(body, F.length(name) + 2).alias("value"))

    every = F.transform(F.filter(args, lambda arg: arg.startswith("--")), named)
    names = every["name"]
    return F.filter(every, lambda option, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), option["name"]))


def launch_options(requests: DataFrame) -> DataFrame:
    """``(request_id, name, value)``, one row per request and distinct name."""
    return requests.select("request_id", F.inline(_options(F.col("args"))))


def _option_maps(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "job", F.try_element_at("args", F.lit(1)).alias("first_arg"),
        F.coalesce(F.map_from_entries(_options(F.col("args"))), F.create_map().cast("map<string,string>")).alias("opts"),
    )


def _opt(name: str) -> Column:
    return F.element_at(F.col("opts"), F.lit(name))


def _has(name: str) -> Column:
    return F.coalesce(F.map_contains_key(F.col("opts"), F.lit(name)), F.lit(False))


def _digits(col: Column) -> Column:
    return F.coalesce(col.rlike(r"\A[0-9]+\z"), F.lit(False))


def _first_broken(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule that does not hold, else null."""
    out = F.lit(None).cast("string")
    for holds, reason in reversed(rules):
        out = F.when(~holds, F.lit(reason)).otherwise(out)
    return out


def validate_requests(requests: DataFrame) -> DataFrame:
    """``(request_id, status, reason)``: help, accepted or refused, with the
    first broken rule as the reason of a refusal."""
    df = _option_maps(requests)
    source = F.lower(_opt("source-format"))
    sink = F.lower(_opt("sink-format"))
    mode = F.lower(F.coalesce(_opt("output-mode"), F.lit("append")))
    trigger = F.coalesce(_opt("trigger-interval-secs"), F.lit("0"))
    is_copy = F.col("job") == "simple_query"
    is_count = F.col("job") == "wordcount_query"

    def source_needs(fmt: str) -> Column:
        names = SOURCE_REQUIRED[fmt]
        ok = F.lit(True)
        for n in names:
            ok = ok & _has(f"source-option-{n}")
        if fmt == "rate":
            ok = ok & _digits(_opt("source-option-rows-per-second"))
        return (source != fmt) | ok

    def sink_needs(fmt: str) -> Column:
        ok = F.lit(True)
        for n in SINK_REQUIRED[fmt]:
            ok = ok & _has(f"sink-option-{n}")
        return (sink != fmt) | ok

    mode_ok = (
        (is_copy & ((mode == "append") | ((mode == "update") & sink.isin("kafka", "console"))))
        | (is_count & (((mode == "update") & sink.isin("kafka", "console"))
                       | ((mode == "complete") & sink.isin("kafka", "iceberg", "console"))))
    )
    sink_text = F.lower(F.coalesce(_opt("sink-option-format"), F.lit("text"))) == "text"
    rules = [
        (F.col("job").isin(*JOBS), "job must be simple_query or wordcount_query"),
        (_has("source-format"), "source-format is required"),
        (_has("sink-format"), "sink-format is required"),
        (_has("checkpoint-location"), "checkpoint-location is required"),
        (~is_count | _has("text-expression"), "text-expression is required for wordcount_query"),
        (F.coalesce(source.isin(*SOURCE_FORMATS), F.lit(False)), "source-format must be file, kafka or rate"),
        (F.coalesce(sink.isin(*SINK_FORMATS), F.lit(False)), "sink-format must be file, kafka, iceberg or console"),
        (mode.isin("append", "update", "complete"), "output-mode must be append, update or complete"),
        (_digits(trigger), "trigger-interval-secs must be a whole number of seconds"),
        (source_needs("file"), "a file source needs path, schema and max-files-per-trigger"),
        (source_needs("kafka"), "a kafka source needs bootstrap-servers, subscribe and starting-offsets"),
        (source_needs("rate"), "a rate source needs rows-per-second in digits"),
        (sink_needs("file"), "a file sink needs path"),
        (sink_needs("kafka"), "a kafka sink needs bootstrap-servers and topic"),
        (sink_needs("iceberg"), "an iceberg sink needs table-name"),
        (F.coalesce(mode_ok, F.lit(False)), "output mode not allowed for this job and sink"),
        ((sink != "file") | ~sink_text | (source == "file"), "a text file sink needs a file source"),
    ]
    reason = _first_broken(rules)
    is_help = F.col("job").isin(*JOBS) & F.coalesce(F.col("first_arg") == "help", F.lit(False))
    return df.select(
        "request_id",
        F.when(is_help, "help").when(reason.isNull(), "accepted").otherwise("refused").alias("status"),
        F.when(is_help, F.lit(None).cast("string")).otherwise(reason).alias("reason"),
    )


# Broker settings that have an option of their own, by side: option, then property.
BROKER_OPTIONS = {
    "source": {
        "bootstrap-servers": "kafka.bootstrap.servers",
        "subscribe": "subscribe",
        "starting-offsets": "startingOffsets",
        "fail-on-data-loss": "failOnDataLoss",
    },
    "sink": {"bootstrap-servers": "kafka.bootstrap.servers", "topic": "topic"},
}


def _setting(name: Column, value: Column) -> Column:
    return F.struct(name.alias("property"), value.alias("value"))


def _broker_settings(side: str) -> Column:
    """The settings of one side, an empty array where it isn't a broker."""
    prefix = f"{side}-option-kafka-option-"
    client = F.transform(
        F.filter(F.map_entries("opts"), lambda o: o["key"].startswith(prefix)),
        lambda o: _setting(F.concat(F.lit("kafka."), F.substr(o["key"], F.lit(len(prefix) + 1))), o["value"]),
    )
    defaults = {"failOnDataLoss": "true"}
    own = F.array(*(
        _setting(F.lit(prop), F.coalesce(_opt(f"{side}-option-{option}"), F.lit(defaults.get(prop))))
        for option, prop in BROKER_OPTIONS[side].items()
    ))
    own = F.filter(own, lambda s: s["value"].isNotNull() & ~F.array_contains(client["property"], s["property"]))
    return F.when(F.lower(_opt(f"{side}-format")) == "kafka", F.concat(own, client))


def connector_settings(requests: DataFrame) -> DataFrame:
    """``(request_id, role, property, value)`` handed to each broker side.

    Client properties ``kafka-option-X`` of a side become ``kafka.X`` and
    replace a setting of the same name.
    """
    sides = F.array(*(F.struct(F.lit(side).alias("role"), _broker_settings(side).alias("settings"))
                      for side in BROKER_OPTIONS))
    return (
        _option_maps(requests)
        .select("request_id", F.inline(sides))
        .select("request_id", "role", F.inline("settings"))
    )


def catalog_settings(requests: DataFrame) -> DataFrame:
    """``(request_id, property, value)``: the session settings that register the
    named catalog of each request with a table sink.

    The catalog comes from the options ``iceberg-catalog-name``, ``-class``,
    ``-type`` and ``-warehouse`` or ``-uri``. A request without a plain name,
    with a type other than ``hadoop`` or ``hive``, or without that type's
    address gives no rows.
    """
    def option(name: str) -> Column:
        return _opt(f"iceberg-catalog-{name}")

    kind = option("type")
    place = F.when(kind == "hadoop", "warehouse").when(kind == "hive", "uri")
    address = F.when(kind == "hadoop", option("warehouse")).when(kind == "hive", option("uri"))
    base = F.concat(F.lit("spark.sql.catalog."), option("name"))
    settings = F.array(
        _setting(base, F.coalesce(option("class"), F.lit(ICEBERG_CATALOG_CLASS))),
        _setting(F.concat(base, F.lit(".type")), kind),
        _setting(F.concat(base, F.lit("."), place), address),
    )
    return (
        _option_maps(requests)
        .where((F.lower(_opt("sink-format")) == "iceberg") & option("name").rlike(r"\A\w+\z") & (address != ""))
        .select("request_id", F.inline(settings))
    )
