select word, count(*) as occurrences
from document_words
where word not in ('a', 'b', 'c')
group by word
