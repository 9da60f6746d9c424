"""District and store scoring: the convenience index (PCI) and attraction index (SAI).

Two profiles exist. ``frame`` is the scheduled batch computation; ``view`` is
the layered SQL-view computation, which floors each day's net registrations at
zero, clamps opening hours, counts a missing rating as 0 and rounds each
intermediate sum. Every function here is DataFrame -> DataFrame; grouping is a
hash aggregate (map-side combined), per-group statistics are joined back and
table-wide ones (min, max, medians) are read as scalar subqueries; none is
computed with a window over a whole group.

Notation: n = store count of a district and category, v = a store's review
count, R = its rating, C = the mean rating of its district and category,
m = the review-count prior, h = weekly opening hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawgrid.operators.common import attach_scalars, broadcast_checked, city_code, dimension_grid, round_half_even, settled
from pawgrid.operators.quantiles import group_quantiles

# Category weights of the convenience index: 1 hospital, 2 restaurant,
# 3 hotel, 4 salon, 5 supplies, 6 shelter, 7 24-hour hospital.
CATEGORY_WEIGHTS = {1: 0.27, 2: 0.09, 3: 0.11, 4: 0.15, 5: 0.13, 6: 0.03, 7: 0.22}
PRIOR_STRENGTH = 30          # t in w = n / (n + t)
SCALE_LOW, SCALE_SPAN = 0.5, 9.0   # robust scaling maps to 0.5 .. 9.5
FULL_WEEK_HOURS = 168.0
SAI_EXPONENTS = (0.4, 0.3, 0.3)  # potential, space, maturity


def weight_of(category_col: str = "category_id", weights: dict[int, float] = CATEGORY_WEIGHTS):
    """Category weight as a column expression (a literal map lookup, no join)."""
    m = F.create_map(*[x for k, v in sorted(weights.items()) for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, F.col(category_col)), F.lit(0.0))


# ---------------------------------------------------------------- pets


def net_pets(regis: DataFrame, profile: str = "frame") -> DataFrame:
    """Registered pets per district over all days and both animals.

    frame: pets = sum(regis_count) - sum(removal_count), may be negative.
    view:  pets = sum(max(regis_count - removal_count, 0)); gross = sum(regis_count).
    Every row counts as it stands, repeats included.
    """
    if profile == "frame":
        return regis.groupBy("loc_id").agg(
            (F.sum("regis_count") - F.sum("removal_count")).cast("long").alias("pets"))
    net = F.greatest(F.coalesce(F.col("regis_count"), F.lit(0)) - F.coalesce(F.col("removal_count"), F.lit(0)),
                     F.lit(0))
    return regis.groupBy("loc_id").agg(
        F.coalesce(F.sum(net), F.lit(0)).cast("long").alias("pets"),
        F.coalesce(F.sum("regis_count"), F.lit(0)).cast("long").alias("gross"))


# ---------------------------------------------------------------- store stats


def category_stats(stores: DataFrame, profile: str = "frame", districts: DataFrame | None = None,
                   categories: DataFrame | None = None) -> DataFrame:
    """Store count n and mean rating per (loc_id, category_id).

    frame: groups that have stores; mean skips null ratings.
    view:  every district x listed category; null rating counts as 0; 0 when no stores.
    """
    if profile == "frame":
        return stores.groupBy("loc_id", "category_id").agg(
            F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    grid = dimension_grid(districts.select("loc_id"), categories, "category_id")
    agg = stores.groupBy("loc_id", "category_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.coalesce(F.col("rating"), F.lit(0.0))).alias("mean_rating"))
    return (grid.join(agg, ["loc_id", "category_id"], "left")
            .select("loc_id", "category_id",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    F.coalesce(F.col("mean_rating"), F.lit(0.0)).alias("mean_rating")))


def review_prior(stores: DataFrame, strength: int = PRIOR_STRENGTH) -> DataFrame:
    """Review-count prior m per (loc_id, category_id) with stores.

    m = w * P75(v | district, category) + (1 - w) * P75(v | city, category),
    w = n / (n + strength). City is the loc_id's three-letter code.
    """
    s = stores.select("loc_id", "category_id", "rating_total").withColumn("city", city_code())
    district = s.groupBy("loc_id", "category_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("rating_total").cast("double"), 0.75).alias("p75_district"))
    city = group_quantiles(s, ["city", "category_id"], "rating_total", {"p75_city": 0.75})
    w = F.col("n") / (F.col("n") + F.lit(strength))
    return (district.withColumn("city", city_code())
            .join(city, ["city", "category_id"], "left")
            .select("loc_id", "category_id", F.col("n").cast("long").alias("n"), "p75_district", "p75_city",
                    (w * F.col("p75_district") + (F.lit(1.0) - w) * F.col("p75_city")).alias("m")))


def availability(hours_col, clamp: bool = False):
    """Opening-hours factor 0.5 + 0.5 * h / 168 (view clamps h to 0..168, null as 0)."""
    h = F.col(hours_col) if isinstance(hours_col, str) else hours_col
    if clamp:
        h = F.least(F.greatest(F.coalesce(h, F.lit(0.0)), F.lit(0.0)), F.lit(FULL_WEEK_HOURS))
    return F.lit(0.5) + F.lit(0.5) * h / F.lit(FULL_WEEK_HOURS)


def bayes_rating(r, v, c, m):
    """R/5 * v/(v+m) + C/5 * m/(v+m); null when v + m is 0."""
    total = v + m
    return (r / F.lit(5.0) * F.try_divide(v, total) + c / F.lit(5.0) * F.try_divide(m, total))


def store_scores(stores: DataFrame, stats: DataFrame, prior: DataFrame, profile: str = "frame") -> DataFrame:
    """Score every store from rating, reviews, hours and its district-category prior.

    frame: score = bayes(R, v, C, m) * availability(h); null when R, C or h is
    null or v + m = 0.
    view:  h clamped, R null as 0, category 7 uses m = 0 and C = R; 0 when v + m = 0.
    """
    # One row per district and category: broadcast, so the stores stay where they are.
    groups = stats.select("loc_id", "category_id", "mean_rating").join(
        prior.select("loc_id", "category_id", "m"), ["loc_id", "category_id"], "full")
    joined = stores.select("id", "loc_id", "category_id", "rating", "rating_total", "op_hours").join(
        broadcast_checked(settled(groups)), ["loc_id", "category_id"], "left")
    v = F.col("rating_total").cast("double")
    if profile == "frame":
        score = bayes_rating(F.col("rating"), v, F.col("mean_rating"), F.col("m")) * availability("op_hours")
        return joined.select("id", "loc_id", city_code().alias("city_id"), "category_id",
                             score.alias("store_score"))
    is24 = F.col("category_id") == F.lit(7)
    r = F.coalesce(F.col("rating"), F.lit(0.0))
    m = F.when(is24, F.lit(0.0)).otherwise(F.coalesce(F.col("m"), F.lit(0.0)))
    c = F.when(is24, r).otherwise(F.coalesce(F.col("mean_rating"), r))
    v0 = F.coalesce(v, F.lit(0.0))
    score = F.coalesce(bayes_rating(r, v0, c, m), F.lit(0.0)) * availability("op_hours", clamp=True)
    return joined.select("id", "loc_id", "category_id", score.alias("store_score"))


# ---------------------------------------------------------------- district-category scores


def category_raw_scores(scores: DataFrame, pets: DataFrame, profile: str = "frame") -> DataFrame:
    """Summed store scores per ten thousand pets, per (loc_id, category_id) with stores.

    frame: raw = total / (pets / 10000); 0 when pets is missing or 0.
    view:  the divisor is at least one pet.
    """
    totals = scores.groupBy("loc_id", "category_id").agg(
        F.coalesce(F.sum("store_score"), F.lit(0.0)).alias("total"))
    j = totals.join(pets.select("loc_id", "pets"), "loc_id", "left")
    p = F.col("pets").cast("double")
    if profile == "frame":
        raw = F.when(p.isNull() | (p == 0), F.lit(0.0)).otherwise(F.col("total") / (p / F.lit(10000.0)))
    else:
        raw = F.col("total") / (F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(1.0)) / F.lit(10000.0))
    return j.select("loc_id", "category_id", raw.alias("raw"))


def robust_scale(raw: DataFrame, col: str = "raw") -> DataFrame:
    """Scale to 0.5..9.5 by P10/P90 within (city, category) and within category.

    norm = 0.5 + 9 * clip((x - P10) / (P90 - P10), 0, 1); 0.5 when P90 = P10.
    Both rounded to 2 places, halves to even.
    """
    base = raw.withColumn("city", city_code())
    by_city = group_quantiles(base, ["city", "category_id"], col, {"c10": 0.10, "c90": 0.90})
    by_all = group_quantiles(base, ["category_id"], col, {"a10": 0.10, "a90": 0.90})

    def norm(lo, hi):
        ratio = F.when(F.col(hi) == F.col(lo), F.lit(0.0)).otherwise(
            (F.col(col) - F.col(lo)) / (F.col(hi) - F.col(lo)))
        clipped = F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))
        return round_half_even(F.lit(SCALE_LOW) + F.lit(SCALE_SPAN) * clipped, 2)

    return (base.join(by_city, ["city", "category_id"], "left")
            .join(F.broadcast(by_all), ["category_id"], "left")
            .select("loc_id", "category_id", norm("c10", "c90").alias("norm_city"),
                    norm("a10", "a90").alias("norm_all")))


def _rank_districts(df: DataFrame, score: str) -> DataFrame:
    """Rank by score descending within city and overall; ties share a rank.

    The input has one row per district (a bounded dimension), so the
    unpartitioned overall ranking window is small.
    """
    w_city = Window.partitionBy(city_code()).orderBy(F.col(score).desc())
    w_all = Window.orderBy(F.col(score).desc())
    return df.withColumns({"rank_city": F.rank().over(w_city).cast("int"),
                           "rank_all": F.rank().over(w_all).cast("int")})


def convenience_index(norms: DataFrame, weights: dict[int, float] = CATEGORY_WEIGHTS) -> DataFrame:
    """PCI per district: round((0.7 * sum_city + 0.3 * sum_all) * 10 / 9.5, 2), with ranks.

    sum_city / sum_all are weighted sums of norm_city / norm_all over the
    district's categories; a missing category adds 0 and weights are not rescaled.
    """
    w = weight_of("category_id", weights)
    sums = norms.groupBy("loc_id").agg(F.sum(w * F.col("norm_city")).alias("sum_city"),
                                       F.sum(w * F.col("norm_all")).alias("sum_all"))
    pci = round_half_even((F.lit(0.7) * F.col("sum_city") + F.lit(0.3) * F.col("sum_all"))
                          * F.lit(10.0) / F.lit(9.5), 2)
    return _rank_districts(sums.select("loc_id", pci.alias("pci")), "pci").select(
        "loc_id", "pci", "rank_city", "rank_all")


def city_only_index(norms: DataFrame, weights: dict[int, float] = CATEGORY_WEIGHTS,
                    profile: str = "frame") -> DataFrame:
    """District index from within-city scaled scores only, with ranks."""
    w = weight_of("category_id", weights)
    if profile == "frame":
        sums = norms.groupBy("loc_id").agg(F.sum(w * F.col("norm_city")).alias("s"))
        score = round_half_even(F.col("s") * F.lit(10.0) / F.lit(9.5), 2)
    else:
        sums = norms.groupBy("loc_id").agg(
            F.sum(w * F.coalesce(F.col("norm_city"), F.lit(0.5))).alias("s"))
        score = F.round(F.col("s") * F.lit(10.0 / 9.5), 2)
    return _rank_districts(sums.select("loc_id", score.alias("score")), "score").select(
        "loc_id", "score", "rank_city", "rank_all")


def convenience_index_view(norms: DataFrame, weights: dict[int, float] = CATEGORY_WEIGHTS) -> DataFrame:
    """PCI in the view profile: missing norms count 0.5, sums rounded first."""
    w = weight_of("category_id", weights)
    base = norms.groupBy("loc_id").agg(
        F.round(F.sum(F.coalesce(F.col("norm_city"), F.lit(0.5)) * w), 2).alias("city_score_weighted"),
        F.round(F.sum(F.coalesce(F.col("norm_all"), F.lit(0.5)) * w), 2).alias("metro_score_weighted"))
    final = F.round((F.col("city_score_weighted") * F.lit(0.7) + F.col("metro_score_weighted") * F.lit(0.3))
                    * F.lit(10.0 / 9.5), 2)
    scored = base.withColumn("pci", final)
    return _rank_districts(scored, "pci").select(
        "loc_id", "city_score_weighted", "metro_score_weighted", "pci", "rank_city", "rank_all")


# ---------------------------------------------------------------- attraction (SAI)


def _minmax(df: DataFrame, col: str) -> DataFrame:
    """Add ``col``'s min and max over the whole table as columns _min/_max."""
    return attach_scalars(df, df.agg(F.min(col).alias("_min"), F.max(col).alias("_max")))


def _scaled(col: str, equal_value: float | None):
    span = F.col("_max") - F.col("_min")
    value = (F.col(col) - F.col("_min")) / span
    if equal_value is None:
        return F.when(span == 0, F.lit(None).cast("double")).otherwise(value)
    return F.when(F.col(col).isNull(), F.lit(None).cast("double")).when(
        span == 0, F.lit(float(equal_value))).otherwise(value)


def market_potential(districts: DataFrame, pets: DataFrame) -> DataFrame:
    """Demand potential per district, min-max scaled over all districts.

    raw = cbrt((pets/area) * (1000*pets/population) * (population/area));
    null when pets is missing or negative, or area or population is 0.
    potential = (raw - min) / (max - min); 0 when max = min.
    """
    p = F.when(F.col("pets") >= 0, F.col("pets").cast("double"))
    area, pop = F.col("area").cast("double"), F.col("population").cast("double")
    ok = p.isNotNull() & (area != 0) & (pop != 0)
    raw = F.when(ok, F.pow((p / area) * (F.lit(1000.0) * p / pop) * (pop / area), F.lit(1.0 / 3.0)))
    base = (districts.select("loc_id", "area", "population").join(pets.select("loc_id", "pets"), "loc_id", "left")
            .select("loc_id", raw.alias("raw")))
    return _minmax(base, "raw").select("loc_id", "raw", _scaled("raw", 0.0).alias("potential"))


def market_space(stats: DataFrame, pets: DataFrame) -> DataFrame:
    """Room for a new store per (loc_id, category_id) with stores.

    density = n / (pets / 10000), null when pets is missing or not positive;
    space = 1 - minmax(density) over all rows and categories; 1 when max = min.
    """
    p = F.col("pets").cast("double")
    density = F.when(p > 0, F.col("n") / (p / F.lit(10000.0)))
    base = (stats.select("loc_id", "category_id", "n").join(pets.select("loc_id", "pets"), "loc_id", "left")
            .select("loc_id", "category_id", density.alias("density")))
    scaled = _scaled("density", 0.0)
    return _minmax(base, "density").select(
        "loc_id", "category_id", "density", (F.lit(1.0) - scaled).alias("space"))


def industry_maturity(norms: DataFrame) -> DataFrame:
    """How developed supply already is: norm_city / 9.5 per (loc_id, category_id)."""
    return norms.select("loc_id", "category_id", (F.col("norm_city") / F.lit(9.5)).alias("maturity"))


def attraction_index(stats: DataFrame, potential: DataFrame, space: DataFrame, maturity: DataFrame,
                     exponents: tuple[float, float, float] = SAI_EXPONENTS) -> DataFrame:
    """SAI = P^0.4 * S^0.3 * M^0.3 per (loc_id, category_id) with stores; null inputs count 0."""
    a1, a2, a3 = exponents
    j = (stats.select("loc_id", "category_id")
         .join(potential.select("loc_id", "potential"), "loc_id", "left")
         .join(space.select("loc_id", "category_id", "space"), ["loc_id", "category_id"], "left")
         .join(maturity.select("loc_id", "category_id", "maturity"), ["loc_id", "category_id"], "left"))

    def term(c, a):
        return F.pow(F.coalesce(F.col(c), F.lit(0.0)), F.lit(a))

    sai = term("potential", a1) * term("space", a2) * term("maturity", a3)
    return j.select("loc_id", "category_id", sai.alias("sai"), (F.lit(10.0) * sai).alias("sai10"))


def attraction_index_view(districts: DataFrame, regis: DataFrame, stores: DataFrame,
                          city_scores: DataFrame, exponents: tuple[float, float, float] = SAI_EXPONENTS
                          ) -> DataFrame:
    """SAI in the view profile.

    Gross registrations (no removals), maturity = mean of the district's
    city-only index / 10, min-max statistics over all rows, divisions by zero
    give NULL, results rounded to 2 places; a district without stores keeps
    one row with a null category.
    """
    a1, a2, a3 = exponents
    gross = regis.groupBy("loc_id").agg(F.sum("regis_count").cast("double").alias("sum_pet"))
    area, pop, sp = F.col("area"), F.col("population").cast("double"), F.col("sum_pet")
    mp = (gross.join(districts.select("loc_id", "area", "population"), "loc_id", "inner")
          .select("loc_id", "sum_pet",
                  F.pow(F.try_divide(sp, area) * (F.try_divide(sp, pop) * F.lit(1000.0)) * F.try_divide(pop, area),
                        F.lit(1.0 / 3.0)).alias("mp")))
    counts = stores.groupBy("loc_id", "category_id").agg(F.count(F.lit(1)).alias("category_count"))
    sat = (counts.join(gross, "loc_id", "inner")
           .select(F.try_divide(F.col("category_count"), F.col("sum_pet") / F.lit(10000.0)).alias("s")))
    sat_stats = sat.agg(F.min("s").alias("min_sat"), F.max("s").alias("max_sat"))
    mp_stats = mp.agg(F.min("mp").alias("min_mp"), F.max("mp").alias("max_mp"))
    maturity = city_scores.groupBy("loc_id").agg(F.avg(F.col("score") / F.lit(10.0)).alias("maturity"))
    j = attach_scalars(attach_scalars(mp, mp_stats).join(counts, "loc_id", "left")
                      .join(maturity, "loc_id", "left"), sat_stats)
    mp_norm = F.try_divide(F.col("mp") - F.col("min_mp"), F.col("max_mp") - F.col("min_mp"))
    sat_raw = F.try_divide(F.col("category_count"), F.col("sum_pet") / F.lit(10000.0))
    sat_ratio = F.try_divide(sat_raw - F.col("min_sat"), F.col("max_sat") - F.col("min_sat"))
    # GREATEST/LEAST here must propagate NULL like SQL engines do, so guard explicitly.
    space = F.when(sat_ratio.isNotNull(), F.least(F.greatest(F.lit(1.0) - sat_ratio, F.lit(0.0)), F.lit(1.0)))
    space_norm = F.when(sat_ratio.isNotNull(), F.lit(1.0) - F.greatest(sat_ratio, F.lit(0.0)))
    sai = F.pow(mp_norm, F.lit(a1)) * F.pow(space, F.lit(a2)) * F.pow(F.col("maturity"), F.lit(a3))
    return j.select(
        "loc_id", "category_id", "category_count",
        F.round(mp_norm, 2).alias("market_potential_norm"),
        F.round(sat_raw, 2).alias("store_saturation_raw"),
        F.round(space_norm, 2).alias("store_saturation_norm"),
        F.round(F.col("maturity"), 2).alias("pet_industry_maturity"),
        F.round(sai, 2).alias("sai"),
        F.round(sai * F.lit(10.0), 2).alias("sai10"))


def market_quadrants(pci: DataFrame, sai: DataFrame) -> DataFrame:
    """Label districts by high/low PCI x high/low mean SAI10; high = at or above the exact median."""
    a = sai.groupBy("loc_id").agg(F.avg("sai10").alias("attraction"))
    j = pci.select("loc_id", "pci").join(a, "loc_id", "inner")
    med = j.agg(F.percentile("pci", 0.5).alias("med_pci"), F.percentile("attraction", 0.5).alias("med_a"))
    k = attach_scalars(j, med)
    hp, ha = F.col("pci") >= F.col("med_pci"), F.col("attraction") >= F.col("med_a")
    label = (F.when(hp & ha, F.lit("mature")).when(hp, F.lit("saturated"))
             .when(ha, F.lit("growth")).otherwise(F.lit("low_activity")))
    return k.select("loc_id", "pci", "attraction", label.alias("quadrant"))
