"""Forecast requests and the station search box, resolved against the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.names import station_label
from dockcast.session import materialize

OK, UNKNOWN, AMBIGUOUS = "ok", "unknown", "ambiguous"
INVALID_REQUEST, INVALID_DATE, INVALID_PATTERN, INVALID_HOUR = (
    "invalid_request", "invalid_date", "invalid_pattern", "invalid_hour")

#: Length of the runs of characters by which labels are indexed.
PIECE = 3

RESOLVED_COLUMNS = ("request_id", "status", "station", "station_name", "capacity", "candidates", "date", "hour")


def _valid_pattern(pattern):
    """True when the text compiles as a Java regular expression (checked in the JVM)."""
    compiled = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"),
                               F.concat(F.lit("(?iu)"), pattern))
    return compiled.isNotNull()


def _matches(named: DataFrame, cat: DataFrame) -> DataFrame:
    """(name, c_station) of the distinct patterns and the stations whose names they match.

    A pattern of letters, digits and spaces stands for itself: it finds its stations through the
    index. Only real patterns are tried on every name.
    """
    names = named.select("name").distinct()
    plain = F.col("name").rlike(r"^[a-zA-Z0-9 À-ÖØ-Þà-öø-þ]+$")
    labels = cat.filter("c_name is not null").select(F.col("c_station").alias("station"), _folded(F.col("c_name")).alias("low"))
    texts = names.filter(plain).select("name", _folded(F.col("name")).alias("text"))
    direct = texts.join(containing(texts, labels).select("text", "station"), "text").select("name", F.col("station").alias("c_station"))
    tried = names.filter(~plain).join(cat, F.expr("regexp_like(c_name, concat('(?iu)', name))")).select("name", "c_station")
    return direct.unionByName(tried)


def _folded(text):
    """Lower case; also of the signs that case-insensitive patterns take for i, k, s and å."""
    return F.lower(F.translate(text, "\u0130\u0131\u212a\u017f\u212b", "iiks\u00e5"))


def resolve(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Validate each request and resolve its station by number or by name pattern.

    Checks, in order: neither number nor name -> invalid_request; a date that is not
    exactly YYYY-MM-DD of a real day -> invalid_date; a number -> ok or unknown (the
    name is then ignored); a name -> invalid_pattern, unknown, ambiguous (with the
    candidate numbers) or ok; finally an ok request with an hour outside 0..23 ->
    invalid_hour. Name matching is a case-insensitive (Unicode) regular expression
    search in the stored station name; null names never match. Equal names are
    matched once.
    """
    day = F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col("date"), "yyyy-MM-dd"))
    req = requests.withColumn("day", day)
    pre = (F.when(F.col("station").isNull() & F.col("name").isNull(), F.lit(INVALID_REQUEST))
           .when(F.col("day").isNull(), F.lit(INVALID_DATE)))
    req = req.withColumn("pre", pre)
    cat = catalogue.select(F.col("station").alias("c_station"), F.col("station_name").alias("c_name"),
                           F.col("capacity").alias("c_capacity"))

    by_number = (req.filter(F.col("pre").isNull() & F.col("station").isNotNull())
                 .join(cat, F.col("station") == F.col("c_station"), "left")
                 .select("request_id", F.when(F.col("c_station").isNotNull(), F.lit(OK))
                         .otherwise(F.lit(UNKNOWN)).alias("status"),
                         F.col("c_station").alias("r_station"), F.col("c_name").alias("r_name"),
                         F.col("c_capacity").alias("r_capacity"),
                         F.lit(None).cast("array<bigint>").alias("candidates")))

    named = req.filter(F.col("pre").isNull() & F.col("station").isNull()).withColumn(
        "valid_pattern", _valid_pattern(F.col("name")))
    bad_pattern = named.filter(~F.col("valid_pattern")).select(
        "request_id", F.lit(INVALID_PATTERN).alias("status"), F.lit(None).cast("bigint").alias("r_station"),
        F.lit(None).cast("string").alias("r_name"), F.lit(None).cast("int").alias("r_capacity"),
        F.lit(None).cast("array<bigint>").alias("candidates"))
    good = named.filter(F.col("valid_pattern")).select("request_id", "name")
    hits = good.join(_matches(good, cat), "name").join(cat, "c_station")
    per_request = hits.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("c_station")).alias("cands"),
        F.min_by(F.struct("c_station", "c_name", "c_capacity"), "c_station").alias("one"))
    by_name = (good.select("request_id").join(per_request, "request_id", "left")
               .select("request_id",
                       F.when(F.col("n").isNull(), F.lit(UNKNOWN)).when(F.col("n") == 1, F.lit(OK))
                       .otherwise(F.lit(AMBIGUOUS)).alias("status"),
                       F.when(F.col("n") == 1, F.col("one.c_station")).alias("r_station"),
                       F.when(F.col("n") == 1, F.col("one.c_name")).alias("r_name"),
                       F.when(F.col("n") == 1, F.col("one.c_capacity")).alias("r_capacity"),
                       F.when(F.col("n") >= 2, F.col("cands")).alias("candidates")))

    resolved = by_number.unionByName(bad_pattern).unionByName(by_name)
    out = req.join(resolved, "request_id", "left")
    status = F.coalesce(F.col("pre"), F.col("status"))
    status = F.when((status == OK) & F.col("hour").isNotNull() & ~F.col("hour").between(0, 23),
                    F.lit(INVALID_HOUR)).otherwise(status)
    one = status.isin(OK, INVALID_HOUR)
    return out.select(
        "request_id", status.alias("status"),
        F.when(one, F.col("r_station")).alias("station"),
        F.when(one, F.col("r_name")).alias("station_name"),
        F.when(one, F.col("r_capacity")).alias("capacity"),
        F.when(status == AMBIGUOUS, F.col("candidates")).alias("candidates"),
        F.col("day").alias("date"), "hour")


def _pieces(text):
    """All distinct runs of ``PIECE`` characters of a text."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(places, lambda i: F.substr(text, i, F.lit(PIECE))))


def containing(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of a distinct ``text`` and a row of ``labels`` whose ``low`` label contains it.

    Labels are indexed by their short runs of characters. A text looks up only the one of its runs
    that the fewest labels have, and is compared with those labels. Texts shorter than a run match
    the beginnings of runs, so they are looked up among the distinct runs, not among the labels.
    """
    index = materialize(labels.select("station", F.explode(_pieces(F.col("low"))).alias("piece")))
    runs = materialize(index.groupBy("piece").agg(F.count("*").alias("size")))
    texts = texts.select("text").distinct()
    long = texts.filter(F.length("text") >= PIECE).select("text", F.explode(_pieces(F.col("text"))).alias("piece"))
    long = (long.join(runs, "piece", "left").groupBy("text")
            .agg(F.min(F.struct(F.coalesce("size", F.lit(0)).alias("size"), "piece")).alias("rarest")).select("text", "rarest.piece"))
    # Every part of a label that is shorter than a run lies in a run, or in a label that is itself shorter.
    parts = runs.select("piece", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(PIECE - 1)), lambda n: F.transform(F.sequence(F.lit(1), F.lit(PIECE)), lambda i: F.substr(F.col("piece"), i, n))))).alias("text"))
    short = texts.filter(F.length("text").between(1, PIECE - 1)).join(parts.distinct(), "text").select("text", "piece")
    found = long.unionByName(short).join(index, "piece").select("text", "station").distinct()
    every = texts.filter("text = ''").crossJoin(labels.select("station"))  # one text that all labels contain
    return (found.unionByName(every).join(labels, "station").filter(F.col("low").contains(F.col("text"))))


def search(terms: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(term_id, station, label) where the lower-cased term is a substring of the lower-cased label.

    Equal terms are looked up once.
    """
    labels = catalogue.select("station", station_label("station_name", "station").alias("label")).withColumn("low", F.lower("label"))
    wanted = terms.select("term_id", F.lower("term").alias("text"))
    return wanted.join(containing(wanted, labels).select("text", "station", "label"), "text").select("term_id", "station", "label")
