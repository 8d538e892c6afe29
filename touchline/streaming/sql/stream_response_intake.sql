SELECT conv_id, session_id, archived_ihc AS ihc, newest_batch AS batch_id, times_scored FROM archived
