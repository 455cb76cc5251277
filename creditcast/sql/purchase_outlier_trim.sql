WITH {common}
SELECT p_all.uid, p_all.buy_time, p_all.cate_id, p_all.net AS consume_amount, cut.cut
FROM p_all, cut WHERE p_all.net > 0 AND p_all.net < cut.cut
