"""Entity resolution for products across locales and shops, without enumerating pairs within a group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsift.functions import text
from shelfsift.operators.graph import connected_components, relabel_by_component
from shelfsift.operators.rows import aggregate, join_lookup, with_sql
from shelfsift.schemas import PRODUCT_KEY
from shelfsift.session import materialize


def group_matching_products(products: DataFrame, labels: DataFrame) -> DataFrame:
    """Group products into connected components linked by shop codes, model codes and labelled pairs.

    Each group is identified by its lowest product key and includes ``group_size`` and ``n_shops``.

    The graph's nodes are codes rather than products. A product maps to its model code if it has one
    and adds an edge to its shop code, so a code shared by a million products is still one node.
    """
    shop_code = f"if(ean = '', NULL, {_node_id('shop', 'retailer', 'ean')})"
    model_code = f"if(model_code IS NULL, NULL, {_node_id('model', 'model_code')})"
    with_codes = with_sql(
        products, model_code=text.model_code("name"), shop_code=shop_code
    ).selectExpr(
        *PRODUCT_KEY,
        "shop_code",
        f"coalesce({model_code}, shop_code, {_node_id('product', *PRODUCT_KEY)}) AS home",
    )
    product_nodes = materialize(with_codes, "homes")

    def select_nodes(side: str) -> DataFrame:
        return product_nodes.selectExpr(
            f"struct(retailer, url) AS product_{side}", f"home AS {side}"
        )

    label_edges = (
        _select_positive_pairs(labels)
        .join(select_nodes("a"), "product_a")
        .join(select_nodes("b"), "product_b")
    )
    edges = product_nodes.selectExpr("home AS a", "shop_code AS b").unionByName(
        label_edges.select("a", "b")
    )
    grouped = relabel_by_component(
        product_nodes.drop("shop_code"), "home", connected_components(edges)
    )
    members = materialize(grouped, "members")
    groups = aggregate(
        members,
        ["home"],
        lowest="min(struct(retailer, url))",
        group_size="count(*)",
        n_shops="count(DISTINCT retailer)",
    )
    return join_lookup(members, groups, ["home"]).selectExpr(
        *PRODUCT_KEY,
        "lowest.retailer AS group_retailer",
        "lowest.url AS group_url",
        "group_size",
        "n_shops",
    )


def _node_id(node_type: str, *columns: str) -> str:
    return f"to_json(array('{node_type}', {', '.join(columns)}))"


def _select_positive_pairs(labels: DataFrame) -> DataFrame:
    """Return the unordered product pairs whose latest label marks them as a match."""
    key_a = "struct(retailer_a AS retailer, url_a AS url)"
    key_b = "struct(retailer_b AS retailer, url_b AS url)"
    pairs = with_sql(
        labels,
        product_a=f"least({key_a}, {key_b})",
        product_b=f"greatest({key_a}, {key_b})",
    )
    latest_label = "max_by(is_same, struct(labelled_at, label_id))"
    return aggregate(pairs, ["product_a", "product_b"], is_same=latest_label).filter(
        "is_same"
    )
