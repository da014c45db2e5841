"""GCP cost allocation by team, project, folder and linked account group. Credits are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from billfold.functions.ledger import TEAM_LABEL, label_value, usage_month
from billfold.functions.money import or_zero, ratio, total, total_or_zero
from billfold.operators.components import connected_components
from billfold.operators.relations import with_group_totals
from billfold.session import materialize

_BILL_KEY = ("source_system", "month", "currency")


def allocate_by_team(ledger: DataFrame) -> DataFrame:
    """Return monthly cost and bill share per account, currency and team label. Unlabelled cost has a null team."""
    team_costs = materialize(
        _with_month(ledger)
        .withColumn("team", label_value(TEAM_LABEL))
        .groupBy(*_BILL_KEY, "team")
        .agg(count("*").alias("line_count"), total_or_zero("cost").alias("cost"))
    )
    with_bill_totals = with_group_totals(
        team_costs, _BILL_KEY, total("cost").alias("bill")
    )
    return with_bill_totals.select(
        *team_costs.columns, ratio(col("cost"), col("bill")).alias("share")
    )


def roll_up_by_hierarchy(ledger: DataFrame) -> DataFrame:
    """Roll up cost by project, folder and organization. A charge counts once for each of its ancestors."""
    # Pre-aggregate by project so that only a few rows are exploded by ancestor.
    project_costs = ledger.groupBy("project.id", "project.ancestors", "currency").agg(
        count("*").alias("line_count"), total_or_zero("cost").alias("cost")
    )
    ancestor_names = array_distinct(array_compact("ancestors.resource_name"))
    nodes = project_costs.withColumn("node", explode_outer(ancestor_names))
    matching_ancestors = F.filter(
        "ancestors", lambda ancestor: ancestor["resource_name"] == col("node")
    )
    return nodes.groupBy("node", "currency").agg(
        F.min(array_min(matching_ancestors["display_name"])).alias("display_name"),
        count_distinct("id").alias("projects"),
        F.sum("line_count").alias("line_count"),
        total("cost").alias("cost"),
    )


def allocate_shared_costs(ledger: DataFrame) -> DataFrame:
    """Allocate each monthly bill's shared cost to its projects in proportion to their positive direct cost.

    Shared cost is cost without a project. If no project has a positive cost, it stays on a null `project_id` row.
    """
    project_costs = (
        _with_month(ledger)
        .groupBy(*_BILL_KEY, col("project.id").alias("project_id"))
        .agg(total_or_zero("cost").alias("cost"))
    )
    cost = col("cost")
    shared_cost = col("pool")
    allocation_base = col("base")
    is_shared = isnull("project_id")
    with_bill_totals = with_group_totals(
        project_costs,
        _BILL_KEY,
        total_or_zero(when(is_shared, cost)).alias("pool"),
        total(when(~is_shared & (cost > 0), cost)).alias("base"),
    )
    direct_cost = or_zero(when(~is_shared, cost))
    allocation_share = when(is_shared, 1.0).when(cost > 0, ratio(cost, allocation_base))
    allocated_cost = or_zero(shared_cost.cast("double") * allocation_share)
    return with_bill_totals.where(
        ~is_shared | (allocation_base.isNull() & (shared_cost != 0))
    ).select(
        *_BILL_KEY,
        "project_id",
        direct_cost.alias("direct_cost"),
        allocated_cost.alias("allocated_cost"),
        (direct_cost.cast("double") + allocated_cost).alias("total_cost"),
    )


def group_linked_accounts(ledger: DataFrame) -> DataFrame:
    """Group accounts that are linked by shared projects, directly or transitively.

    Each connected component (`family`) is identified by its minimum account ID. A project's accounts each get
    an edge to the minimum among them, which connects them without generating every pair.
    """
    project_id = nullif(col("project.id"), lit("")).alias("project_id")
    account_projects = materialize(
        ledger.select("source_system", project_id).distinct()
    )
    shared_projects = (
        account_projects.groupBy("project_id")
        .agg(F.min("source_system").alias("lowest_holder"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    edges = account_projects.join(shared_projects, "project_id", "left")
    components = connected_components(
        edges.dropna(subset="lowest_holder"), "source_system", "lowest_holder"
    )
    accounts = (
        edges.groupBy("source_system")
        .agg(count("lowest_holder").alias("shared_projects"))
        .join(
            components.withColumnRenamed("node", "source_system"),
            "source_system",
            "left",
        )
        .withColumn("family", coalesce("root", "source_system"))
    )
    with_component_sizes = with_group_totals(
        accounts, ["family"], count("*").alias("family_size")
    )
    return with_component_sizes.select(
        "source_system", "family", "family_size", "shared_projects"
    )


def _with_month(ledger: DataFrame) -> DataFrame:
    return ledger.where(isnotnull("usage_start_time")).withColumn(
        "month", usage_month()
    )
