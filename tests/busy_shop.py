"""Synthetic shop dataset, large enough that its IDs dominate file format overhead."""

import random
from datetime import datetime, timedelta


def generate_large_tables(order_count: int = 6000) -> dict[str, list[dict]]:
    rng = random.Random(4)

    def generate_id() -> str:
        return rng.randbytes(16).hex()

    seller_ids = [generate_id() for _ in range(order_count // 20)]
    product_seller_pairs = [
        (generate_id(), rng.choice(seller_ids)) for _ in range(order_count // 2)
    ]
    customer_unique_ids = [generate_id() for _ in range(order_count // 2)]
    orders, customers, items, reviews = [], [], [], []
    for _ in range(order_count):
        order_id = generate_id()
        customer_id = generate_id()
        purchased_at = datetime(2017, 1, 1) + timedelta(days=rng.randrange(600))
        orders.append(
            {
                "order_id": order_id,
                "customer_id": customer_id,
                "order_status": "delivered",
                "order_purchase_timestamp": str(purchased_at),
                "order_delivered_customer_date": str(
                    purchased_at + timedelta(days=rng.randrange(20))
                ),
                "order_estimated_delivery_date": str(purchased_at + timedelta(days=15)),
            }
        )
        customers.append(
            {
                "customer_id": customer_id,
                "customer_unique_id": rng.choice(customer_unique_ids),
            }
        )
        reviews.append(
            {"review_id": generate_id(), "order_id": order_id, "review_score": 4}
        )
        for order_item_id, (product_id, seller_id) in enumerate(
            rng.sample(product_seller_pairs, 3), start=1
        ):
            foreign_keys = {
                "order_id": order_id,
                "product_id": product_id,
                "seller_id": seller_id,
            }
            items.append(
                {
                    **foreign_keys,
                    "order_item_id": order_item_id,
                    "price": 9,
                    "freight_value": 1,
                }
            )
    return {
        "raw_orders": orders + orders[::100],
        "raw_customers": customers + customers[::100],
        "raw_order_items": items + items[::100],
        "raw_order_reviews": reviews + reviews[::100],
        "raw_products": [
            {"product_id": product_id} for product_id, _ in product_seller_pairs
        ],
        "raw_sellers": [{"seller_id": seller_id} for seller_id in seller_ids],
    }
