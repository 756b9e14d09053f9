"""Builders for synthetic storefront API response pages."""

import json

from tests.shop import make_edges, landed


def shop_money(amount):
    return {"shopMoney": {"amount": amount}}


def order_page(*order_numbers, **fields):
    line_item = {
        "variant": {"barcode": "007"},
        "currentQuantity": 2,
        "originalUnitPrice": "20.00",
        "taxLines": [{"price": "3.20"}, {"price": "not a number"}],
        "discountAllocations": [{"allocatedAmount": {"amount": "3.00"}}],
        "duties": [{"price": shop_money("1.25")}],
    }
    base_order = {
        "createdAt": "2025-02-03T23:30:00-07:00",
        "displayFinancialStatus": "PAID",
        "displayFulfillmentStatus": "UNFULFILLED",
        "lineItems": make_edges([line_item]),
        "shippingLines": {
            "nodes": [{"discountAllocations": line_item["discountAllocations"]}]
        },
        "transactions": [
            {"status": "SUCCESS", "fees": [{"amount": {"amount": "0.30"}}]}
        ],
    }
    nodes = [
        base_order | {"id": f"o{number}", "name": f"#{number}"}
        for number in order_numbers
    ]
    return landed("orders_graphql", {"data": {"orders": make_edges(nodes)}}, **fields)


def product_page(product_id, *variants):
    """Build a GraphQL page for one product from ``(variant_id, barcode)`` pairs."""
    nodes = [
        {
            "id": variant_id and f"gid://shop/ProductVariant/{variant_id}",
            "inventoryItem": {"id": f"i{variant_id}"},
            "barcode": barcode,
            "inventoryQuantity": 3,
            "availableForSale": True,
        }
        for variant_id, barcode in variants
    ]
    products = make_edges([{"id": product_id, "variants": make_edges(nodes)}])
    return landed("products_graphql", {"data": {"products": products}})


def with_throttle_error(page):
    """Return a copy of the page with a rate limit error alongside its data."""
    body = json.loads(page["body"]) | {"errors": [{"message": "THROTTLED"}]}
    return page | {"body": json.dumps(body)}
