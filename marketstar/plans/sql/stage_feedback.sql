SELECT feedback_id, order_id, feedback_score, CASE WHEN regexp_full_match(feedback_form_sent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(feedback_form_sent_date, '%Y-%m-%d %H:%M:%S') END AS feedback_form_sent_date, CASE WHEN regexp_full_match(feedback_answer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(feedback_answer_date, '%Y-%m-%d %H:%M:%S') END AS feedback_answer_date FROM order_feedback
