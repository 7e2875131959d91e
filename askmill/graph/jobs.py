"""Job entry points that run the answer graph analyses on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from askmill.graph import authority, communities, components, distances
from askmill.sources.site import Site


def user_authority_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's authority based on whose questions they answer."""
    return authority.user_authority_rank(Site(spark, folder).posts)


def user_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the answer graph, including isolated users."""
    return components.user_components(Site(spark, folder).posts)


def hops_from_top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each reachable user's distance in hops to the nearest of the ten most viewed authors."""
    site = Site(spark, folder)
    return distances.hops_from_top_authors(site.posts, site.users)


def user_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of users who mostly answer each other's questions."""
    return communities.user_communities(Site(spark, folder).posts)
