SELECT window_start_ms || '-' || lang AS document_id,
       json_object('count', doc_count, 'lang', lang, 'window-start', window_start_ms)::VARCHAR AS document
FROM latest_documents
