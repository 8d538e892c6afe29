SELECT conversion_id AS conv_id, session_id, ihc FROM scores
