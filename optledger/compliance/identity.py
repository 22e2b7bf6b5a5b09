"""Identity resolution: link phone numbers and email addresses that appear in the same source record."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    when,
)

from optledger.functions.consent import has_phone_length, is_valid_email
from optledger.operators.components import symmetrize_edges, connected_components
from optledger.operators.frames import union_all, with_computed_once
from optledger.operators.keyed import join_lookup
from optledger.operators.paths import find_nearest_origins
from optledger.sources.feeds import Feed
from optledger.storage.scratch import keep

# Contacts with a higher degree are treated as hubs: placeholders or switchboards rather than individuals.
MAX_NEIGHBOURS = 20


def extract_contacts(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct valid contacts of each raw row as a sorted `contacts` array."""
    phone_cols = {
        f"phone_{index}": phone for index, phone in enumerate(feed.phone_digits())
    }
    valid_contacts = array(
        when(is_valid_email(feed.email_column), col(feed.email_column)),
        *(when(has_phone_length(name), col(name)) for name in phone_cols),
    )
    contacts = sort_array(array_except(valid_contacts, array(lit(None).cast("string"))))
    return with_computed_once(df.withColumns(phone_cols), "contacts", contacts).select(
        "contacts"
    )


@dataclass(frozen=True)
class ContactGraph:
    """A contact graph split into high-degree nodes (`hubs`) and the edges among all other contacts (`links`)."""

    hubs: DataFrame
    links: DataFrame

    @classmethod
    def of(
        cls, feeds: Mapping[Feed, DataFrame], max_neighbours: int = MAX_NEIGHBOURS
    ) -> "ContactGraph":
        """Build the graph from raw rows. Hubs are detected by degree count, so no task collects all their edges."""
        contacts_df = union_all(
            extract_contacts(df, feed) for feed, df in feeds.items()
        )
        edges_df = keep(_build_contact_edges(contacts_df).distinct()).rows
        degrees_df = (
            symmetrize_edges(edges_df.filter("node <> neighbour"))
            .groupBy("node")
            .count()
        )
        hubs_df = keep(
            degrees_df.filter(col("count") > max_neighbours).select("node")
        ).rows
        return cls(hubs_df, keep(_remove_hub_edges(edges_df, hubs_df)).rows)

    def clusters(self) -> DataFrame:
        """Return each contact with its cluster ID (the minimum contact in the cluster) and cluster size."""
        components_df = keep(connected_components(self.links)).rows
        stats_df = components_df.groupBy("component").agg(
            F.min("node").alias("least"), count("*").alias("size")
        )
        clustered_df = join_lookup(components_df, stats_df, ["component"]).select(
            "node", lit(False), "least", "size"
        )
        hub_singletons_df = self.hubs.select("node", lit(True), "node", lit(1))
        return clustered_df.union(hub_singletons_df).toDF(
            "contact", "is_hub", "cluster_id", "cluster_size"
        )

    def reach(self, origins_df: DataFrame) -> DataFrame:
        """Return the origins (from `extract_contacts`) and all reachable contacts, with hops to the nearest origin."""
        paths_df = find_nearest_origins(
            self.links, origins_df.select(explode("contacts").alias("node")).distinct()
        )
        return paths_df.selectExpr(
            "node AS contact", "hops", "origin AS nearest_origin"
        )


def _build_contact_edges(contacts_df: DataFrame) -> DataFrame:
    """Build an edge per contact pair in a row, or a self-loop for a single contact. Rows have at most four contacts."""
    size = F.size("contacts")
    neighbours = F.slice("contacts", col("place") + least(size, lit(2)), size)
    exploded_df = contacts_df.select(
        "contacts", posexplode("contacts").alias("place", "node")
    )
    return exploded_df.select("node", explode(neighbours).alias("neighbour"))


def _remove_hub_edges(edges_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Replace each edge to a hub with a self-loop on its non-hub endpoint, so that contact stays in the graph."""
    for side in ("node", "neighbour"):
        flagged_df = join_lookup(
            edges_df,
            hubs_df.select(col("node").alias(side), lit(True).alias("is_hub")),
            [side],
        )
        edges_df = flagged_df.withColumn(side, when(isnull("is_hub"), col(side))).drop(
            "is_hub"
        )
    return edges_df.selectExpr(
        "coalesce(node, neighbour) AS node", "coalesce(neighbour, node) AS neighbour"
    ).dropna()
