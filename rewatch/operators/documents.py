"""Title documents: the JSON card of every title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewatch.functions.columns import title_ref
from rewatch.sources.catalogue import Catalogue
from rewatch.sources.schema import AVAILABLE, UNAVAILABLE

JSON_DATE = "yyyy-MM-dd'T'HH:mm:ss"


def title_json(t: Catalogue, ids: DataFrame | None = None) -> DataFrame:
    """One compact JSON object per distinct title id, keys in the published order.

    An id stored in both title tables is 'ambiguous' and gets no document. With ``ids``
    (title_id), only those titles are read out, and one that no table has is 'not_found'."""

    def rows(df: DataFrame, id_col: str, status: str) -> DataFrame:
        return df.select(F.col(id_col).alias("title_id"), F.lit(status).alias("statut"), *[
            c for c in ("name", "description", "duration_min", "released_at", "origin_country", "multi_language", "expires_at")
        ])

    titles = rows(t.videos, "video_id", AVAILABLE).unionByName(rows(t.archived_titles, "archive_id", UNAVAILABLE))
    if ids is not None:
        ids = ids.filter(F.col("title_id").isNotNull()).distinct()
        titles = titles.join(ids, "title_id", "left_semi")
    doc = F.to_json(
        F.struct(
            F.col("title_id").alias("id"),
            F.col("name").alias("nom"),
            F.col("description"),
            F.col("duration_min").alias("duree"),
            F.date_format("released_at", JSON_DATE).alias("dateSortie"),
            F.col("origin_country").alias("paysOrigin"),
            F.col("multi_language").alias("multiLangue"),
            F.date_format("expires_at", JSON_DATE).alias("dateExpiree"),
            F.col("statut"),
        ),
        {"ignoreNullFields": "false"},
    )
    grouped = titles.groupBy("title_id").agg(F.count(F.lit(1)).alias("_n"), F.first(doc).alias("_doc"))
    if ids is not None:
        grouped = ids.join(grouped, "title_id", "left")
    return grouped.select(
        "title_id",
        F.when(F.col("_n").isNull(), F.lit("not_found"))
        .when(F.col("_n") > 1, F.lit("ambiguous")).otherwise(F.lit("ok")).alias("status"),
        F.when(F.col("_n") == 1, F.col("_doc")).alias("json"),
    )


def account_json(t: Catalogue) -> DataFrame:
    """Everything held about each account as one compact JSON object, without the password.

    Each kind of link is gathered per account before it meets the accounts. Repeated follows
    and copies of a viewing count once; repeated favourites are kept. Copies are equal, so
    they have the same account and drop out while its viewings are gathered, in one shuffle."""

    def gathered(rows: DataFrame, name: str, item: Column, collect=F.collect_list) -> DataFrame:
        return rows.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.array_sort(collect(item)).alias(name))

    viewed = F.struct(F.col("viewing_id").alias("id"), title_ref().alias("video"), F.col("viewed_at").alias("date"))
    dated = lambda v: F.struct(v["id"].alias("id"), v["video"].alias("video"), F.date_format(v["date"], JSON_DATE).alias("date"))
    viewings = gathered(t.viewings, "visionnages", viewed, F.collect_set)
    parts = {
        "categories": gathered(t.user_categories.select("user_id", "category_id").distinct(), "categories", F.col("category_id")),
        "emissions": gathered(t.subscriptions.select("user_id", "show_id").distinct(), "emissions", F.col("show_id")),
        "favoris": gathered(t.favourites, "favoris", title_ref()),
        "visionnages": viewings.withColumn("visionnages", F.transform("visionnages", dated)),
    }
    rows = t.users.drop("password")
    for name, found in parts.items():
        rows = rows.join(found, "user_id", "left").withColumn(name, F.coalesce(name, F.array().cast(found.schema[name].dataType)))
    keys = {"user_id": "id", "login": "login", "last_name": "nom", "first_name": "prenom", "birth_date": "dateNaiss", "email": "mail",
            "signed_up_at": "dateInscription", "newsletter": "abonnement", "country": "pays"}
    dates = ("birth_date", "signed_up_at")
    fields = [(F.date_format(c, JSON_DATE) if c in dates else F.col(c)).alias(key) for c, key in keys.items()]
    return rows.select("user_id", F.to_json(F.struct(*fields, *parts), {"ignoreNullFields": "false"}).alias("json"))
