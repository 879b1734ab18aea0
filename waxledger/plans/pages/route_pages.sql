SELECT page_id, kind, id_record FROM ${parsed_pages}
