"""Shipment planning: allocate units of each product to distributors.

Each step adds columns to a single DataFrame::

    snapshots --build_planning_grid--> grid --planning_model--> model --allocate_*--> plan --score_products--> scores

Products are independent except for ``shared_caps``, which are converted to per-product limits before planning. The
DataFrame is therefore partitioned by product once and planned without further shuffles.
By then the facts are aggregated to one row per product and distributor, so a product's group stays small even if it
accounts for a third of all sales.
"""
