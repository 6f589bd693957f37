-- The schools from which admitted links lead back to themselves.
SELECT earlier AS urn, arg_min(later, hops) AS next_urn, min(later) AS cycle_id,
       max(hops) AS cycle_length
FROM admitted_routes
GROUP BY earlier
HAVING bool_or(later = earlier)
