SELECT line_id, word_no, word FROM words WHERE origin = 'socket'
