SELECT repo_name, ref_name, object_id, peeled_id FROM refs WHERE starts_with(ref_name, 'refs/heads/')
