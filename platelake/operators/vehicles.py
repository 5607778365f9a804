"""Vehicles behind the plate texts: what their readings agree on, and which texts are misreadings.

A busy text (a shuttle vehicle, a shop sign) may make up a large share of all
detections. Every step therefore counts or merges the readings of a text
before it compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platelake.operators.components import component_roots
from platelake.operators.frames import EVENT_TIME_SQL, VEHICLE_SIGHTINGS_SQL, explode_detections, vehicle_sightings
from platelake.operators.hygiene import FRAME_COLUMNS, row_fingerprint
from platelake.session import written

_SINGLE = ("countryName", "color", "bodyStyle", "year")


def vehicle_registry(frames: DataFrame) -> DataFrame:
    """For each plate text the values that its detections read most often.

    Null and empty texts have no row, null and empty readings no vote. Make
    and model are elected as a pair. Ties go to the smallest value in
    code-point order; of one make's models, null comes last.
    """
    counted = vehicle_sightings(frames).where(F.length("plateText") > 0).groupBy(
        "plateText", *_SINGLE, "make", "model"
    ).agg(F.count("*").alias("n"))
    nothing = F.lit(None).cast("string")
    votes = F.array(
        F.struct(F.lit("all").alias("attribute"), nothing.alias("value"), nothing.alias("model")),
        *(F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value"), nothing.alias("model")) for name in _SINGLE),
        F.struct(F.lit("make").alias("attribute"), F.col("make").alias("value"), F.col("model")),
    )
    tallied = counted.select("plateText", "n", F.inline(votes)).where(
        (F.length("value") > 0) | (F.col("attribute") == "all")
    ).groupBy("plateText", "attribute", "value", "model").agg(F.sum("n").alias("n"))
    best = lambda name: F.min(F.when(F.col("attribute") == name, F.struct(
        -F.col("n"), "value", F.col("model").isNull().alias("unnamed"), "model"
    )))
    elected = tallied.groupBy("plateText").agg(
        F.sum(F.when(F.col("attribute") == "all", F.col("n"))).alias("detections"), *(best(a).alias(a) for a in (*_SINGLE, "make"))
    )
    return elected.select(
        "plateText", "detections", F.col("countryName.value").alias("countryName"), F.col("color.value").alias("color"),
        F.col("bodyStyle.value").alias("bodyStyle"), F.col("make.value").alias("make"), F.col("make.model").alias("model"),
        F.col("year.value").alias("year"),
    )


def misread_links(detections: DataFrame, window_seconds: float = 10) -> DataFrame:
    """Links ``a``, ``b`` between plate texts that one changed character and a moment separate.

    Not every such pair is listed, but all texts that such pairs connect are
    connected. ``detections`` has ``text`` and ``createDateTime``.

    Time is cut into spans as long as the window. So two readings within the
    window lie in one span or in neighbouring ones, and those of one span
    always are. Texts that differ in one replaced character leave the same
    rest when it is taken out, at the same place; taking one character out of
    a text with an inserted one leaves the other text. Texts are grouped by
    these rests and their span, so no two texts are compared that have
    nothing in common.
    """
    width = F.lit(round(window_seconds * 1_000_000))
    micros = F.unix_micros("createDateTime")
    seen = written(detections.where((F.length("text") > 0) & micros.isNotNull()).groupBy(
        "text", F.floor(micros / F.greatest(width, F.lit(1))).alias("span")
    ).agg(F.min(micros).alias("first"), F.max(micros).alias("last")), "plate-readings")
    rests = F.transform(F.sequence(F.lit(1), F.length("text")), lambda k: F.struct(
        k.alias("place"), F.concat(F.substring("text", F.lit(1), k - 1), F.substring("text", k + 1, F.length("text"))).alias("rest")
    ))
    shortened = seen.select("text", "span", "first", "last", F.inline(rests))

    # Replaced characters: the texts of a group are all linked, so one stands for it.
    groups = shortened.groupBy("place", "rest", "span").agg(
        F.min("text").alias("a"), F.max("text").alias("b"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    members = shortened.join(groups.where("a < b").select("place", "rest", "span", "a"), ["place", "rest", "span"])
    following = groups.select("place", "rest", (F.col("span") - 1).alias("span"), F.col("a").alias("next"), F.col("first").alias("again"))
    later = groups.join(following, ["place", "rest", "span"]).where((F.col("again") - F.col("last") <= width) & (F.col("a") != F.col("next")))

    # Inserted characters: one text is the rest of the other, in the same span or a neighbouring one.
    whole = seen.select(
        F.col("text").alias("rest"), F.explode(F.array(*(F.col("span") + k for k in (-1, 0, 1)))).alias("span"),
        F.col("first").alias("from"), F.col("last").alias("to"),
    )
    inserted = shortened.drop("place").distinct().join(whole, ["rest", "span"]).where(
        F.greatest(F.col("first") - F.col("to"), F.col("from") - F.col("last")) <= width
    )
    return members.select("a", F.col("text").alias("b")).where("a <> b").union(
        later.select("a", F.col("next").alias("b"))
    ).union(inserted.select(F.col("text").alias("a"), F.col("rest").alias("b"))).distinct()


def resolve_plate_misreads(frames: DataFrame, window_seconds: float = 10) -> DataFrame:
    """Map every plate text to the most frequent text among those it is a misreading of, or is misread as.

    Null and empty texts have no row. Of equally frequent texts the smallest
    in code-point order counts. A text without misreadings maps to itself.
    """
    found = explode_detections(frames).select(F.col("plate.text").alias("text"), "createDateTime")
    counts = found.where(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("detections"))
    roots = component_roots(misread_links(found, window_seconds)).withColumnRenamed("node", "text")
    grouped = counts.join(roots, "text", "left").withColumn("root", F.coalesce("root", "text"))
    chosen = grouped.groupBy("root").agg(F.min(F.struct(-F.col("detections"), "text")).alias("best"))
    return grouped.join(chosen, "root").select(
        F.col("text").alias("plateText"), "detections", F.col("best.text").alias("vehicleText")
    )


def confidence_reliability(frames: DataFrame) -> DataFrame:
    """How often readings of one plate text agree, by attribute and ten-percent band of confidence.

    A reading's agreement is the share of the text's other readings of that
    attribute that have the same name. Exact copies of a frame count once.
    Readings without a name, a text or another reading are left out.
    ``band`` is the lower end of the band, null for a confidence outside 0 to
    100.
    """
    car = F.col("plate.car")
    first = {
        "country": (F.get("plate.country", F.lit(0)), "name"), "bodyStyle": (F.get(car["bodyStyle"], F.lit(0)), "name"),
        "color": (F.get(car["color"], F.lit(0)), "name"), "make": (F.get(car["makeModelYear"], F.lit(0)), "make"),
    }
    readings = F.array(*(
        F.struct(F.lit(attribute).alias("attribute"), value[name].alias("name"), value["confidence"].alias("confidence"))
        for attribute, (value, name) in first.items()
    ))
    # Copies meet as fingerprints with a few values, not as nested frames.
    found = frames.select(row_fingerprint(*FRAME_COLUMNS).alias("row"), F.posexplode("plates").alias("place", "plate")).select(
        "row", "place", F.col("plate.text").alias("text"), F.inline(readings)
    ).where((F.length("text") > 0) & (F.length("name") > 0)).distinct()
    confidence = F.col("confidence")
    band = F.when(confidence.between(0, 100), F.least(F.floor(confidence / 10) * 10, F.lit(90))).cast("int")
    counted = found.groupBy("attribute", "text", "name", band.alias("band")).agg(F.count("*").alias("n"))
    same = F.sum("n").over(Window.partitionBy("attribute", "text", "name"))
    every = F.sum("n").over(Window.partitionBy("attribute", "text"))
    return counted.select("attribute", "band", "n", same.alias("same"), every.alias("every")).where("every > 1").groupBy(
        "attribute", "band"
    ).agg(F.sum("n").alias("readings"), (F.sum(F.col("n") * (F.col("same") - 1) / (F.col("every") - 1)) / F.sum("n")).alias("agreement"))


# -- reference SQL (DuckDB) ------------------------------------------------------

def _most_read(column: str) -> str:
    return f"""(SELECT {column} FROM s v WHERE v.plateText = t.plateText AND {column} <> ''
    GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


VEHICLE_REGISTRY_SQL = f"""WITH s AS (SELECT * FROM ({VEHICLE_SIGHTINGS_SQL}) WHERE plateText <> ''),
t AS (SELECT plateText, count(*) AS detections FROM s GROUP BY plateText),
pairs AS (
  SELECT plateText, make, model, row_number() OVER (
    PARTITION BY plateText ORDER BY count(*) DESC, make, model NULLS LAST) AS place
  FROM s WHERE make <> '' GROUP BY plateText, make, model
)
SELECT t.plateText, detections, {_most_read("countryName")} AS countryName, {_most_read("color")} AS color,
       {_most_read("bodyStyle")} AS bodyStyle, p.make, p.model, {_most_read('"year"')} AS "year"
FROM t LEFT JOIN pairs p ON p.plateText = t.plateText AND p.place = 1"""

RESOLVE_PLATE_MISREADS_SQL = f"""WITH RECURSIVE d AS (
  SELECT p.text AS text, ts FROM (SELECT unnest(plates) AS p, {EVENT_TIME_SQL} AS ts FROM frames) WHERE p.text <> ''
),
n AS (SELECT text, count(*) AS detections FROM d GROUP BY text),
seen AS (SELECT DISTINCT text, ts FROM d WHERE ts IS NOT NULL),
links AS (
  SELECT DISTINCT x.text AS a, y.text AS b FROM seen x JOIN seen y
    ON y.ts BETWEEN x.ts - INTERVAL 10 SECONDS AND x.ts + INTERVAL 10 SECONDS AND x.text <> y.text
  WHERE levenshtein(x.text, y.text) = 1
),
reach AS (SELECT text AS a, text AS b FROM n UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT r.a AS plateText, min(own.detections) AS detections,
       first(r.b ORDER BY other.detections DESC, r.b) AS vehicleText
FROM reach r JOIN n own ON own.text = r.a JOIN n other ON other.text = r.b GROUP BY r.a"""

CONFIDENCE_RELIABILITY_SQL = """WITH p AS (
  SELECT row_number() OVER () AS place, p FROM (SELECT unnest(plates) AS p FROM (SELECT DISTINCT * FROM frames))
),
r AS (
  SELECT 'country' AS attribute, place, p.text AS text, p.country[1].name AS name, p.country[1].confidence AS c FROM p
  UNION ALL SELECT 'bodyStyle', place, p.text, p.car.bodyStyle[1].name, p.car.bodyStyle[1].confidence FROM p
  UNION ALL SELECT 'color', place, p.text, p.car.color[1].name, p.car.color[1].confidence FROM p
  UNION ALL SELECT 'make', place, p.text, p.car.makeModelYear[1].make, p.car.makeModelYear[1].confidence FROM p
),
n AS (
  SELECT attribute, c, count(*) OVER (PARTITION BY attribute, text, name) AS same, count(*) OVER (PARTITION BY attribute, text) AS every
  FROM r WHERE text <> '' AND name <> ''
)
SELECT attribute, CAST(CASE WHEN c BETWEEN 0 AND 100 THEN least(floor(c / 10) * 10, 90) END AS INTEGER) AS band,
       count(*) AS readings, avg((same - 1) / (every - 1)) AS agreement
FROM n WHERE every > 1 GROUP BY 1, 2"""
