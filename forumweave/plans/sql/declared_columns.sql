-- The columns that each table file fills. A number is a string's limit, and ! means mandatory.
WITH tables(table_name, file_name, declaration) AS (VALUES
    ('users', 'Users.xml', 'Id:bigint! Reputation:int! CreationDate:timestamp_ntz! DisplayName:40
        LastAccessDate:timestamp_ntz! WebsiteUrl:200 Location:100 AboutMe:string Views:int!
        UpVotes:int! DownVotes:int! AccountId:bigint'),
    ('badges', 'Badges.xml', 'Id:bigint! UserId:bigint! Name:50! Date:timestamp_ntz!
        Class:smallint! TagBased:boolean!'),
    ('posts', 'Posts.xml', 'Id:bigint! PostTypeId:smallint! CreationDate:timestamp_ntz! Score:int!
        ViewCount:int Body:string OwnerUserId:bigint LastActivityDate:timestamp_ntz Title:250
        Tags:250 AnswerCount:int CommentCount:int ContentLicense:string ParentId:bigint
        LastEditorUserId:bigint LastEditDate:timestamp_ntz AcceptedAnswerId:bigint
        ClosedDate:timestamp_ntz LastEditorDisplayName:40 CommunityOwnedDate:timestamp_ntz
        FavoriteCount:int OwnerDisplayName:40'),
    ('tags', 'Tags.xml', 'Id:bigint! TagName:35 Count:int! IsRequired:boolean ExcerptPostId:bigint
        WikiPostId:bigint IsModeratorOnly:boolean'),
    ('post_links', 'PostLinks.xml', 'Id:bigint! CreationDate:timestamp_ntz! PostId:bigint!
        RelatedPostId:bigint LinkTypeId:smallint!'),
    ('post_history', 'PostHistory.xml', 'Id:bigint! PostHistoryTypeId:smallint! PostId:bigint
        RevisionGUID:uuid! CreationDate:timestamp_ntz! UserId:bigint Text:string
        ContentLicense:string Comment:400 UserDisplayName:40'),
    ('comments', 'Comments.xml', 'Id:bigint! PostId:bigint! Score:int! Text:600!
        CreationDate:timestamp_ntz! UserId:bigint UserDisplayName:30'),
    ('votes', 'Votes.xml', 'Id:bigint! PostId:bigint VoteTypeId:smallint!
        CreationDate:timestamp_ntz UserId:bigint BountyAmount:int')
)
SELECT table_name, file_name, split_part(entry, ':', 1) AS attribute,
       lower(regexp_replace(attribute, '([a-z])([A-Z])', '\1_\2', 'g')) AS column_name,
       rtrim(split_part(entry, ':', 2), '!') AS data_type,
       try_cast(data_type AS INTEGER) AS max_length, ends_with(entry, '!') AS is_mandatory
FROM (SELECT *, unnest(regexp_split_to_array(declaration, '\s+')) AS entry FROM tables)
