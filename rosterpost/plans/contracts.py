"""Code lookups and consistency checks for members' labor contracts."""

from pyspark.sql import DataFrame

from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.lookup import CodeMaps
from rosterpost.operators.rules import drop_null_keys
from rosterpost.plans.jobs import filter_active_jobs


def with_contract_code(contracts: DataFrame, code_maps: CodeMaps) -> DataFrame:
    """Add ``contract_code`` by exact match on contract name; null if the name is missing or unmapped."""
    return code_maps.lookup(
        contracts, "contract", "contract_name", into="contract_code"
    )


def _collect_code_sets(df: DataFrame, **source_columns: str) -> DataFrame:
    """Collect each source column's sorted distinct codes per member. The lookup table bounds the array size."""
    aggregations = {
        alias: f"sort_array(collect_set({column}))"
        for alias, column in source_columns.items()
    }
    return aggregate(drop_null_keys(df, ["member_id"]), ["member_id"], **aggregations)


def collect_contract_codes_by_member(
    contracts: DataFrame, code_maps: CodeMaps
) -> DataFrame:
    """Return each member's sorted, distinct ``contract_codes``."""
    return _collect_code_sets(
        with_contract_code(contracts, code_maps), contract_codes="contract_code"
    )


def find_contract_mismatches(
    jobs: DataFrame, contracts: DataFrame, code_maps: CodeMaps
) -> DataFrame:
    """Find members whose active jobs' units map to different contracts than those in the contracts export."""
    unit_contracts = code_maps.lookup(
        filter_active_jobs(jobs), "unit", "unit_code", into="unit_contract"
    )
    combined = union_all(
        [
            unit_contracts.selectExpr("member_id", "unit_contract"),
            with_contract_code(contracts, code_maps).selectExpr(
                "member_id", "contract_code"
            ),
        ]
    )
    return (
        _collect_code_sets(
            combined, codes_by_unit="unit_contract", codes_by_name="contract_code"
        )
        .filter(
            "size(codes_by_unit) > 0 AND size(codes_by_name) > 0 AND codes_by_unit <> codes_by_name"
        )
        .selectExpr("*", "NOT arrays_overlap(codes_by_unit, codes_by_name) AS disjoint")
    )
