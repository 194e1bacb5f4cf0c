select word, count(doc_id) as dropped, count(distinct doc_id) as documents_hit
from (values ('a'), ('b'), ('c')) blocked(word)
left join document_words using (word)
group by word
