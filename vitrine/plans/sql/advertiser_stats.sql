SELECT (SELECT count(DISTINCT advertiser_id) FROM stored_top_ctr_products)::BIGINT AS advertiser_count,
       (SELECT count(DISTINCT advertiser_id) FROM stored_top_products)::BIGINT AS top_products_advertisers,
       (SELECT count(DISTINCT advertiser_id) FROM stored_top_ctr_products)::BIGINT AS top_ctr_advertisers
