-- Label counts against distinct customers per brand of week 2025-06-02.
SELECT business_name, distinct_pax_id,
       first_gf_order_pax + active_pax + ressurrected_pax + unknown_pax AS labelled_pairs,
       first_gf_order_pax + active_pax + ressurrected_pax + unknown_pax - distinct_pax_id AS difference
FROM ({{brand_lifecycle}})
