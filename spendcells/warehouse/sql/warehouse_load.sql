SELECT * FROM typed_lines SEMI JOIN loaded_uploads USING (upload_id)
