SELECT repo_name, ref_name, object_id, peeled_id FROM ref_rows WHERE is_release
