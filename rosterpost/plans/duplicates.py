"""Entity resolution for member IDs that belong to the same person."""

from pyspark.sql import DataFrame

from rosterpost.functions.text import normalize_text, is_false
from rosterpost.operators.clean import normalize_names, normalize_phones
from rosterpost.operators.columns import union_all
from rosterpost.operators.components import connected_components
from rosterpost.operators.grouping import aggregate, distinct_keys
from rosterpost.operators.joins import ROWS_PER_LANE, SaltedJoin, enrich, find_hot_keys
from rosterpost.operators.rules import drop_null_keys
from rosterpost.operators.similarity import find_similar_pairs
from rosterpost.plans.audiences import NAME_COLUMNS, PERSONAL
from rosterpost.plans.contacts import get_first_contact_rows
from rosterpost.plans.jobs import get_birth_dates
from rosterpost.plans.register import get_listed_emails
from rosterpost.workspace import materialize

PLACEHOLDER_BIRTH_DATE = "DATE '1900-01-01'"
MAX_NAME_DISTANCE = 2
MAX_MEMBERS_PER_IDENTIFIER = 10


def _build_identities(contacts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Assign an identity to each member with a valid first name, last name and birth date.

    Members who match exactly on all three form a group: ``identity`` is its lowest member ID and
    ``n_namesakes`` is its size. Only that representative member takes part in fuzzy matching.
    """
    names = get_first_contact_rows(contacts).selectExpr(
        "member_id",
        *(f"{normalize_text(column)} AS {column}" for column in NAME_COLUMNS),
    )
    valid_members = names.join(get_birth_dates(jobs), "member_id").filter(
        f"first_name <> '' AND last_name <> '' AND birth_day <> {PLACEHOLDER_BIRTH_DATE}"
    )
    keys = ["birth_day", *NAME_COLUMNS]
    exact_matches = aggregate(
        valid_members, keys, lowest_id="min(member_id)", n_members="count(*)"
    ).filter("n_members > 1")
    return materialize(
        enrich(valid_members, exact_matches, keys).selectExpr(
            "member_id",
            *keys,
            "coalesce(lowest_id, member_id) AS identity",
            "coalesce(n_members, 1) AS n_namesakes",
        )
    )


def _links(identities: DataFrame) -> DataFrame:
    """Return edges between matching identities, plus a self-loop for each identity with multiple members."""
    representatives = identities.filter("member_id = identity")
    unpivoted = representatives.selectExpr(
        "identity",
        "n_namesakes",
        "birth_day",
        "stack(2, true, first_name, last_name, false, last_name, first_name) AS (by_first, same_name, other_name)",
    )
    pairs = find_similar_pairs(
        unpivoted,
        ["birth_day", "by_first", "same_name"],
        "other_name",
        MAX_NAME_DISTANCE,
    )
    fuzzy_edges = pairs.selectExpr(
        "a.identity",
        "b.identity",
        "a.n_namesakes",
        "b.n_namesakes",
        "birth_day",
        "distance",
    )
    self_loops = representatives.filter("n_namesakes > 1").selectExpr(
        "identity", "identity", "n_namesakes", "n_namesakes", "birth_day", "0"
    )
    return union_all(
        df.toDF("a", "b", "n_a", "n_b", "birth_day", "name_distance")
        for df in (fuzzy_edges, self_loops)
    )


def find_candidate_pairs(
    contacts: DataFrame, jobs: DataFrame, rows_per_lane: int = ROWS_PER_LANE
) -> DataFrame:
    """Find member pairs with the same birth date, one identical name and the other within ``MAX_NAME_DISTANCE``."""
    identities = _build_identities(contacts, jobs)
    edges = materialize(_links(identities))
    hot_keys = find_hot_keys(
        aggregate(edges, ["b"], n_left="sum(n_a)", n_right="max(n_b)"), rows_per_lane
    )
    salted_join = SaltedJoin(
        "b", hot_keys, identities.selectExpr("identity AS b", "member_id AS second")
    )
    with_first_member = edges.join(
        identities.selectExpr("identity AS a", "member_id AS first"), "a"
    )
    return (
        salted_join.finish(salted_join.spread(with_first_member))
        .filter("a <> b OR first < second")
        .selectExpr(
            "least(first, second) AS member_a",
            "greatest(first, second) AS member_b",
            "birth_day",
            "name_distance",
        )
    )


def build_merge_proposals(contacts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build one merged record per connected component of candidate pairs.

    An email opt-out by any member applies to the whole component. Components are computed over
    identities, so exact matches are never expanded into individual pairs.
    """
    identities = _build_identities(contacts, jobs)
    components = connected_components(_links(identities).selectExpr("a", "b")).toDF(
        "identity", "survivor_id", "size"
    )
    survivor_lookup = materialize(
        enrich(identities, components, ["identity"], "inner").selectExpr(
            "member_id", "survivor_id"
        )
    )
    members = get_first_contact_rows(
        contacts, refuses=f"bool_or({is_false('email_allowed')})"
    )
    emails = get_listed_emails(contacts).selectExpr("member_id", "email")
    merged = aggregate(
        enrich(union_all([members, emails]), survivor_lookup, ["member_id"], "inner"),
        ["survivor_id"],
        member_ids="sort_array(collect_set(member_id))",
        first_name="min_by(first_name, row_no)",
        last_name="min_by(last_name, row_no)",
        email_refused="bool_or(refuses)",
        emails="IF(bool_or(refuses), array(), sort_array(collect_set(email)))",
    )
    return normalize_names(merged, NAME_COLUMNS)


def cluster_members(
    contacts: DataFrame, max_members_per_identifier: int = MAX_MEMBERS_PER_IDENTIFIER
) -> DataFrame:
    """Assign every member to a cluster, linking members transitively by shared personal emails and phones.

    An identifier shared by more than ``max_members_per_identifier`` members is ignored as a placeholder.
    """
    stack_rows = [
        f"'email', {normalize_text(column)}" for column in PERSONAL.email_columns
    ]
    stack_rows.append("'phone', cell_phone")
    identifiers = normalize_phones(
        drop_null_keys(contacts, ["member_id"]), ["cell_phone"]
    ).selectExpr(
        "member_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (kind, identifier)",
    )
    # One member over the limit is enough to detect a placeholder. Spark applies the rank limit before
    # the shuffle, so a placeholder's members are never all shuffled to a single task.
    identifier_window = "PARTITION BY identifier, kind"
    edges = (
        identifiers.filter("identifier <> ''")
        .distinct()
        .selectExpr(
            "*", f"row_number() OVER ({identifier_window} ORDER BY member_id) AS holder"
        )
        .filter(f"holder <= {max_members_per_identifier + 1}")
        .selectExpr(
            "member_id",
            f"min(member_id) OVER ({identifier_window}) AS first_holder",
            f"count(*) OVER ({identifier_window}) AS n_holders",
        )
        .filter(
            f"n_holders <= {max_members_per_identifier} AND member_id <> first_holder"
        )
    )
    clusters = connected_components(edges.drop("n_holders")).withColumnRenamed(
        "node", "member_id"
    )
    return (
        distinct_keys(contacts, "member_id")
        .join(clusters, "member_id", "left")
        .selectExpr(
            "member_id",
            "coalesce(component, member_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )
