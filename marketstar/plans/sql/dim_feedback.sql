SELECT * FROM dim_feedback
