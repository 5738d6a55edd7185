SELECT u.* FROM stage_uploads u JOIN stage_load_decisions USING (upload_id) WHERE decision = 'loaded'
